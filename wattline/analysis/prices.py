"""Price analyses: negative-price episodes, cheapest windows, volatility and yearly quantiles."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    hour,
    inline,
    lead,
    month,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    year,
)

from wattline.functions.calendar import DAY_NAMES, day_name, month_start
from wattline.functions.clock import grid_offset, local_date
from wattline.functions.columns import make_struct
from wattline.functions.numeric import round_half_up
from wattline.market import STEP
from wattline.operators.blocks import (
    IS_OWN_BLOCK_COLUMN,
    BLOCK_COLUMN,
    assign_overlapping_blocks,
)
from wattline.operators.runs import find_consecutive_runs
from wattline.warehouse.current import current_prices

YEARLY_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

_MEAN_PRICE_DIGITS = 6


def negative_price_calendar(prices_df: DataFrame) -> DataFrame:
    """Count negative-price 15-minute intervals per region by local year, month, hour and weekday.

    ``prices_df`` must have one row per region and timestamp, and a ``start_local`` column. All
    seven weekdays are returned, with a null count for those without negative prices. The other
    dimensions include only observed values.
    """
    start = col("start_local")
    dimensions = {
        "year": year(start),
        "month": month(start),
        "hour": hour(start),
        "weekday": day_name(start),
    }
    counts_df = (
        prices_df.filter(col("price_eur_mwh") < 0)
        .groupBy(
            "region_id",
            *(expr.cast("string").alias(dim) for dim, expr in dimensions.items()),
        )
        .agg(count("*").alias("rows"))
    )
    bucket_counts = array(
        *(
            make_struct(axis=dim, bucket=col(dim), rows=col("rows"))
            for dim in dimensions
        ),
        *(make_struct(axis="weekday", bucket=name, rows=None) for name in DAY_NAMES),
    )
    return (
        counts_df.select("region_id", inline(bucket_counts))
        .groupBy("region_id", "axis", "bucket")
        .agg(F.sum("rows").alias("occurrences"))
    )


def find_cheapest_windows(
    staged_prices_df: DataFrame, duration: timedelta = timedelta(hours=4)
) -> DataFrame:
    """Find the contiguous window with the lowest mean price per region and local day.

    Ties are broken by earliest start. A window belongs to the day on which it starts and may
    extend past midnight. Windows with a missing interval are excluded. ``day_price`` is the mean
    over the whole day, for comparison.
    """
    start = col("timestamp_utc")
    price = col("price_eur_mwh")
    following_rows = duration // STEP - 1
    series_window = Window.partitionBy(
        "region_id", BLOCK_COLUMN, grid_offset(start)
    ).orderBy(start)
    is_contiguous = (
        lead(start, following_rows).over(series_window) == start + following_rows * STEP
    )
    window_price = when(
        is_contiguous, avg(price).over(series_window.rowsBetween(0, following_rows))
    )
    candidate = struct(
        round_half_up("window_price", _MEAN_PRICE_DIGITS), start, "window_price"
    )
    prices_df = current_prices(staged_prices_df)
    return (
        assign_overlapping_blocks(prices_df, "timestamp_utc", look_ahead=duration)
        .withColumn("window_price", window_price)
        .filter(IS_OWN_BLOCK_COLUMN)
        .groupBy("region_id", local_date(start).alias("berlin_date"))
        .agg(
            F.min(when(col("window_price").isNotNull(), candidate)).alias("cheapest"),
            avg(price).alias("day_price"),
        )
        .filter(col("cheapest").isNotNull())
        .select(
            "region_id",
            "berlin_date",
            col("cheapest.timestamp_utc").alias("start_utc"),
            (col("cheapest.timestamp_utc") + duration).alias("end_utc"),
            "cheapest.window_price",
            "day_price",
        )
    )


def negative_price_episodes(staged_prices_df: DataFrame) -> DataFrame:
    """Find consecutive runs of negative prices per region, with length, minimum and mean price."""
    prices_df = current_prices(staged_prices_df)
    price = col("price_eur_mwh")
    return find_consecutive_runs(
        prices_df, ["region_id"], "timestamp_utc", price < 0, price
    ).select(
        "region_id",
        "start_utc",
        "end_utc",
        "intervals",
        col("lowest").alias("min_price"),
        (col("total") / col("intervals")).alias("mean_price"),
    )


def monthly_volatility(staged_prices_df: DataFrame) -> DataFrame:
    """Compute price standard deviation and daily spread statistics per region and local month.

    Prices are deduplicated first. The daily spread (maximum minus minimum price) is the potential
    storage arbitrage revenue per MWh.
    """
    price = col("price_eur_mwh")
    day = local_date("timestamp_utc")
    daily_count = col("prices")
    daily_mean = col("mean")
    daily_df = (
        current_prices(staged_prices_df)
        .groupBy("region_id", month_start(day).alias("month_start"), day)
        .agg(
            count("*").alias("prices"),
            avg(price).alias("mean"),
            var_pop(price).alias("variance"),
            (F.max(price) - F.min(price)).alias("spread"),
        )
    )
    group_cols = ["region_id", "month_start"]
    month_window = Window.partitionBy(group_cols)
    month_mean = F.sum(daily_count * daily_mean).over(month_window) / F.sum(
        daily_count
    ).over(month_window)
    sum_of_squares = F.sum(
        daily_count * (col("variance") + (daily_mean - col("month_mean")) ** 2)
    )
    return (
        daily_df.withColumn("month_mean", month_mean)
        .groupBy(group_cols)
        .agg(
            count("*").alias("days"),
            F.sum(daily_count).alias("intervals"),
            F.max("month_mean").alias("mean_price"),
            sqrt(try_divide(sum_of_squares, F.sum(daily_count) - 1)).alias(
                "stddev_price"
            ),
            avg("spread").alias("mean_daily_spread"),
            F.max("spread").alias("max_daily_spread"),
        )
    )


def yearly_quantiles(
    staged_prices_df: DataFrame, relative_error: float = 0.0005
) -> DataFrame:
    """Compute approximate price quantiles per region and UTC year, including duplicate records.

    Each quantile is an observed price whose rank error is at most ``relative_error`` times the
    row count. Only mergeable quantile sketches are shuffled.
    """
    quantiles = percentile_approx(
        "price_eur_mwh",
        list(YEARLY_QUANTILES.values()),
        accuracy=round(1 / relative_error),
    )
    return staged_prices_df.groupBy("region_id", "year").agg(
        count("*").alias("price_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(YEARLY_QUANTILES)),
    )
