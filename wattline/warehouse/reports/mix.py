"""Reports on generation by energy type."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    col,
    dayofweek,
    inline,
    lag,
    last_day,
    lit,
    make_date,
    substring,
    when,
)

from wattline.functions.bitsets import bit_mask, count_distinct_small, has_bit
from wattline.functions.calendar import (
    SHORT_CALENDAR,
    calendar_columns,
    day_name,
    month_name,
)
from wattline.functions.clock import in_local_period
from wattline.functions.columns import first_match, make_struct
from wattline.functions.numeric import (
    or_zero,
    percent,
    round_half_up,
    row_sum,
    sum_where,
)
from wattline.market import HOURS_PER_DAY, STUDY_PERIOD, Period
from wattline.warehouse.marts import hourly_load, is_renewable

# Category order for stacked charts. Unlisted categories sort last.
CATEGORY_PRIORITIES = {"renewable": 1, "nuclear": 2, "fossil": 3}
DEFAULT_PRIORITY = 4


def energy_mix_daily(mix: DataFrame) -> DataFrame:
    """Aggregate generation, revenue and share of load by region, day, energy type and category.

    Despite their names, the ``hourly`` columns aggregate the mart's 15-minute rows.
    """
    avg_share = avg("generation_share_pct")
    priority_cases = {
        rank: col("category") == name for name, rank in CATEGORY_PRIORITIES.items()
    }
    metrics = {
        "total_generation_mwh": F.sum("generation_mwh"),
        "avg_hourly_generation_mwh": avg("generation_mwh"),
        "max_hourly_generation_mwh": F.max("generation_mwh"),
        "data_points": count_distinct_small("hour_berlin"),
        "total_revenue_eur": F.sum("generation_revenue_eur"),
        "avg_share_pct": avg_share,
        "share_pct_display": round_half_up(100 * avg_share),
        "energy_category_priority": first_match(priority_cases, DEFAULT_PRIORITY),
    }
    daily_df = mix.groupBy(
        "region_id", col("berlin_date").alias("date"), "energy_type", "category"
    ).agg(*(expr.alias(name) for name, expr in metrics.items()))
    calendar_cols = calendar_columns("date", SHORT_CALENDAR)
    return daily_df.select(
        "region_id", "date", *calendar_cols, "energy_type", "category", *metrics
    )


def renewable_trend(mix: DataFrame) -> DataFrame:
    """Compute the daily renewable share per region, with moving, monthly and yearly averages.

    Moving averages use row-based frames, so they span more calendar days when dates are missing.
    Windows run on daily totals, so each region has at most 366 rows per year regardless of the
    number of readings.
    """
    daily_df = (
        mix.groupBy("region_id", col("berlin_date").alias("date"))
        .agg(
            *calendar_columns("berlin_date", SHORT_CALENDAR),
            sum_where(is_renewable(), "generation_mwh").alias("renewable_gen_mwh"),
            F.sum("generation_mwh").alias("total_gen_mwh"),
        )
        .withColumn("share", percent("renewable_gen_mwh", "total_gen_mwh"))
    )
    region_window = Window.partitionBy("region_id").orderBy("date")

    def avg_share_over(window: WindowSpec) -> Column:
        return round_half_up(avg("share").over(window))

    return daily_df.select(
        "*",
        round_half_up("share").alias("renewable_share_pct_display"),
        avg_share_over(region_window.rowsBetween(-6, 0)).alias(
            "renewable_share_7day_avg_pct"
        ),
        avg_share_over(region_window.rowsBetween(-29, 0)).alias(
            "renewable_share_30day_avg_pct"
        ),
        avg_share_over(Window.partitionBy("region_id", "year", "month")).alias(
            "monthly_renewable_avg_pct"
        ),
        avg_share_over(Window.partitionBy("region_id", "year")).alias(
            "yearly_renewable_avg_pct"
        ),
        round_half_up(col("share") - lag("share").over(region_window)).alias(
            "daily_change_pct"
        ),
    ).drop("share")


def _aggregate_daily_by_type(
    generation: DataFrame, consumption: DataFrame
) -> DataFrame:
    """Aggregate generation, hours with readings and their load by region, day and energy type.

    Hours with generation readings are encoded as a bitset, so generation is shuffled and joined
    to load at daily rather than hourly grain.
    """
    join_keys = ["region_id", "berlin_date"]
    hours = range(HOURS_PER_DAY)
    daily_generation_df = generation.groupBy(*join_keys, "energy_type").agg(
        F.sum("generation_mwh").alias("generation_mwh"),
        bit_or(bit_mask("hour_berlin")).alias("hours"),
    )
    pivoted_load_df = (
        hourly_load(consumption)
        .groupBy(join_keys)
        .pivot("hour_berlin", list(hours))
        .sum("total_grid_load_mwh")
    )
    loads = (
        or_zero(when(has_bit("hours", lit(hour)), col(str(hour)))) for hour in hours
    )
    return daily_generation_df.join(pivoted_load_df, join_keys, "left").select(
        *join_keys,
        "energy_type",
        "generation_mwh",
        bit_count("hours").alias("cells"),
        row_sum(*loads).alias("load_sum"),
    )


def energy_production_stacked(
    generation: DataFrame, consumption: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Roll up generation and average load per type by day, month and year for drill-down charts.

    At each granularity, load is averaged over the hours in which the energy type has readings,
    with missing load treated as 0. ``date`` is the last day of each period. Yearly rows store the
    year in the month columns because the charts use those columns as their axis.
    """
    in_period = in_local_period("timestamp_utc", period)
    date_col = col("berlin_date")
    rollup_periods = array(
        make_struct(granularity="DAILY", date=date_col),
        make_struct(granularity="MONTHLY", date=last_day(date_col)),
        make_struct(
            granularity="YEARLY", date=make_date(F.year(date_col), lit(12), lit(31))
        ),
    )
    is_daily = col("granularity") == "DAILY"
    is_yearly = col("granularity") == "YEARLY"
    year, month = F.year("date"), F.month("date")
    month_abbr = substring(month_name(month), 1, 3)
    return (
        _aggregate_daily_by_type(
            generation.filter(in_period), consumption.filter(in_period)
        )
        .select("*", inline(rollup_periods))
        .groupBy("region_id", "granularity", "date", "energy_type")
        .agg(
            year.alias("year"),
            when(is_yearly, year).otherwise(month).alias("month"),
            when(is_yearly, year.cast("string"))
            .otherwise(month_abbr)
            .alias("month_short"),
            when(is_daily, dayofweek("date")).alias("day_of_week_num"),
            when(is_daily, day_name("date")).alias("day_of_week_name"),
            F.sum("generation_mwh").alias("total_generation_mwh"),
            (F.sum("load_sum") / F.sum("cells")).alias("avg_grid_load_mwh"),
        )
    )
