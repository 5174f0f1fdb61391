"""Market frame analyses of periods when wind and solar approach or exceed demand."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    explode,
    explode_outer,
    hour,
    inline,
    map_from_entries,
    month,
    signum,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    when,
)

from wattline.functions.clock import local_date, local_hour, local_time
from wattline.functions.columns import make_struct
from wattline.functions.numeric import or_zero, row_sum, sum_where
from wattline.market import HOURS_PER_DAY, STEPS_PER_HOUR
from wattline.market_files.frame import FRAME_KEY
from wattline.operators.lookup import LookupTable
from wattline.operators.quantiles import exact_quantiles
from wattline.operators.ranking import deterministic_sample
from wattline.session import checkpointed

# Main generation sources, in stacking order for the daily chart.
STACKED_SOURCES = (
    "photovoltaics",
    "wind_onshore",
    "wind_offshore",
    "lignite",
    "fossil_gas",
    "hard_coal",
)
QUARTILES = {"q1_price": 0.25, "median_price": 0.5, "q3_price": 0.75}


def _correlation_with_price(col_name: str) -> tuple[Column, Column]:
    """Aggregate the non-null pair count and Pearson correlation (null if a column is constant)."""
    x = when(col("price_eur_mwh").isNotNull(), col(col_name))
    y = when(col(col_name).isNotNull(), col("price_eur_mwh"))
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    clipped_corr = when(F.abs(pearson) > 1, signum(pearson)).otherwise(pearson)
    return count(x), when(both_vary, clipped_corr)


def share_price_correlation(market_df: DataFrame) -> DataFrame:
    """Correlate price with the wind and solar share and with residual load, per region."""
    share_pairs, share_corr = _correlation_with_price("re_share")
    residual_pairs, residual_corr = _correlation_with_price("residual_load")
    return market_df.groupBy("region_id").agg(
        share_pairs.alias("share_pairs"),
        share_corr.alias("corr_re_share_price"),
        residual_pairs.alias("residual_pairs"),
        residual_corr.alias("corr_residual_price"),
    )


def price_by_surplus(market_df: DataFrame) -> DataFrame:
    """Compute box plot statistics for prices per region, with and without a surplus.

    A null price counts as non-negative in ``negative_price_rate``.
    """
    group_cols = ["region_id", "is_surplus"]
    price = col("price_eur_mwh")
    row_count = col("rows")
    counts = checkpointed(
        market_df.groupBy(*group_cols, price).agg(count("*").alias("rows"))
    )
    price_count = sum_where(price.isNotNull(), row_count)
    summary = counts.groupBy(group_cols).agg(
        F.sum(row_count).alias("intervals"),
        price_count.alias("price_count"),
        try_divide(F.sum(price * row_count), price_count).alias("mean_price"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        (sum_where(price < 0, row_count) / F.sum(row_count)).alias(
            "negative_price_rate"
        ),
    )
    quartiles = exact_quantiles(counts, group_cols, "price_eur_mwh", "rows", QUARTILES)
    return summary.join(quartiles, group_cols, "left").select(
        *group_cols,
        "intervals",
        "price_count",
        "mean_price",
        "min_price",
        *QUARTILES,
        "max_price",
        "negative_price_rate",
    )


def surplus_calendar(market_df: DataFrame) -> DataFrame:
    """Count surplus quarter-hours per region by month and by hour, in UTC and local time.

    Empty buckets are zero-filled for every region so that charts share the same axes. Counts are
    looked up in a per-region map, which has at most 72 entries.
    """
    start = col("start_utc")
    months, hours = range(1, 13), range(HOURS_PER_DAY)
    axes = [
        ("utc", "month", month(start), months),
        ("utc", "hour", hour(start), hours),
        ("berlin", "month", month(local_date(start)), months),
        ("berlin", "hour", local_hour(start), hours),
    ]
    row_bucket_keys = array(
        *(make_struct(clock=c, axis=a, bucket=bucket) for c, a, bucket, _ in axes)
    )
    all_axes = array(
        *(
            make_struct(clock=c, axis=a, buckets=list(buckets))
            for c, a, _, buckets in axes
        )
    )
    count_entry = when(col("slot").isNotNull(), struct("slot", "count"))
    bucket_key = struct("clock", "axis", "bucket")
    return (
        market_df.withColumn(
            "slot", explode_outer(when(col("is_surplus"), row_bucket_keys))
        )
        .groupBy("region_id", "slot")
        .count()
        .groupBy("region_id")
        .agg(map_from_entries(collect_list(count_entry)).alias("counts"))
        .select("*", inline(all_axes))
        .withColumn("bucket", explode("buckets"))
        .withColumn("moments", or_zero(try_element_at("counts", bucket_key)))
        .drop("counts", "buckets")
    )


def record_day_profile(market_df: DataFrame) -> DataFrame:
    """Return the full UTC day of each region's peak wind and solar share (earliest if tied)."""
    value_cols = [*STACKED_SOURCES, "grid_load", "re_share"]
    readings = checkpointed(market_df.select(*FRAME_KEY, *value_cols))
    peak = F.min(make_struct(shortfall=-col("re_share"), instant=col("start_utc")))
    region_peaks = (
        readings.dropna(subset="re_share")
        .groupBy("region_id")
        .agg(
            peak["instant"].alias("record_utc"),
            (100 * F.max("re_share")).alias("record_share_pct"),
        )
    )
    record_day = col("record_utc").cast("date")
    return (
        LookupTable(region_peaks, ["region_id"])
        .join_to(readings, "inner")
        .filter(col("start_utc").cast("date") == record_day)
        .select(
            *FRAME_KEY,
            local_time("start_utc").alias("start_local"),
            record_day.alias("record_day"),
            "record_share_pct",
            (col("start_utc") == col("record_utc")).alias("is_record"),
            *value_cols,
        )
    )


def theoretical_export(market_df: DataFrame) -> DataFrame:
    """Sum main-source generation in excess of load per region and UTC day, ignoring deficits.

    ``excess_mwh`` is the actual excess energy. ``total_export_mwh`` is the established metric,
    which divides by four as if the readings were power (MW) rather than energy (MWh).
    """
    excess = row_sum(*map(or_zero, STACKED_SOURCES)) - col("grid_load")
    total_excess = sum_where(excess > 0, excess)
    return market_df.groupBy(
        "region_id", col("start_utc").cast("date").alias("utc_date")
    ).agg(
        count_if(excess > 0).alias("export_intervals"),
        total_excess.alias("excess_mwh"),
        (total_excess / STEPS_PER_HOUR).alias("total_export_mwh"),
    )


def share_price_sample(
    market_df: DataFrame, size: int = 8_000, seed: int = 42
) -> DataFrame:
    """Return a deterministic uniform sample of quarter-hours with a non-null share and price."""
    label = when(col("is_surplus"), "Surplus").otherwise("No surplus")
    points = market_df.select(
        *FRAME_KEY, "re_share", "price_eur_mwh", label.alias("surplus_label")
    )
    return deterministic_sample(points.dropna(), FRAME_KEY, size, seed)
