"""Measure how often wind and solar cover demand in the 15-minute market DataFrame.

An interval is green if its published residual load is negative. Days and years are in UTC.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
)

from wattline.functions.columns import first_match, make_struct
from wattline.functions.numeric import or_zero, round_half_up, rounded_percent
from wattline.market import HOURS_PER_DAY, STEPS_PER_HOUR, WIND_AND_SOLAR
from wattline.operators.ranking import top_n_per_group


def _count_green_intervals() -> Column:
    return count_if(col("residual_load") < 0)


def _avg_metrics() -> list[Column]:
    return [
        round_half_up(avg(100 * col("re_share"))).alias("avg_renewable_share"),
        round_half_up(avg("residual_load")).alias("avg_residual_load"),
    ]


def _days(market_df: DataFrame) -> DataFrame:
    sum_cols = (*WIND_AND_SOLAR, "grid_load")
    return market_df.groupBy(
        "region_id", col("start_utc").cast("date").alias("utc_date")
    ).agg(
        (_count_green_intervals() / STEPS_PER_HOUR).alias("green_sufficient_hours"),
        count("*").alias("total_quarters"),
        rounded_percent(_count_green_intervals(), count("*")).alias(
            "green_sufficient_pct"
        ),
        *_avg_metrics(),
        *(
            round_half_up(or_zero(F.sum(name))).alias(f"{name}_mwh")
            for name in sum_cols
        ),
    )


def sufficiency_by_period(market_df: DataFrame) -> DataFrame:
    """Compute each region's share of green intervals overall, by year and by month of the year."""
    year, month = col("year"), col("month")
    period_type = first_match(
        {"year": year.isNotNull(), "month": month.isNotNull()}, "all"
    )
    grouping_sets = [["region_id"], ["region_id", "year"], ["region_id", "month"]]
    return (
        market_df.withColumns(
            {"year": F.year("start_utc"), "month": F.month("start_utc")}
        )
        .groupingSets(grouping_sets, "region_id", "year", "month")
        .agg(
            period_type.alias("period_type"),
            coalesce(year, month, lit(0)).alias("period"),
            count("*").alias("total_count"),
            _count_green_intervals().alias("green_sufficient_count"),
            rounded_percent(_count_green_intervals(), count("*")).alias(
                "green_sufficient_pct"
            ),
            round_half_up(HOURS_PER_DAY * _count_green_intervals() / count("*")).alias(
                "green_hours_per_day"
            ),
            *_avg_metrics(),
        )
        .drop("year", "month")
    )


def rank_extreme_days(market_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each region's ``top_n`` days with the most and the fewest green hours.

    Both rankings break ties by earliest date.
    """
    daily_df = _days(market_df)
    green_hours = col("green_sufficient_hours")
    rankings = array(
        make_struct(ranking="greenest", score=-green_hours),
        make_struct(ranking="least_green", score=green_hours),
    )
    group_cols = ["region_id", "ranking"]
    ranked_df = top_n_per_group(
        daily_df.select("*", inline(rankings)),
        group_cols,
        ["score", "utc_date"],
        top_n,
        "day_rank",
    )
    return ranked_df.select(
        *group_cols, "day_rank", *daily_df.drop("region_id").columns
    )


def count_green_days(market_df: DataFrame) -> DataFrame:
    """Count each region's fully green (exactly 24 hours), partly green and non-green days."""
    green_hours = col("green_sufficient_hours")
    return (
        _days(market_df)
        .groupBy("region_id")
        .agg(
            count("*").alias("total_days"),
            count_if(green_hours == HOURS_PER_DAY).alias("full_green_days"),
            count_if(~green_hours.isin(0, HOURS_PER_DAY)).alias("partly_green_days"),
            count_if(green_hours == 0).alias("zero_green_days"),
        )
    )
