"""Reports on when generation exceeds load, built from the hourly balance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, dayofmonth, when

from wattline.functions.bitsets import count_distinct_small
from wattline.functions.calendar import month_name, in_period, year_month
from wattline.functions.columns import bucketize
from wattline.functions.numeric import (
    avg_where,
    or_zero,
    percent_change,
    round_half_up,
    rounded_percent,
)
from wattline.market import STUDY_PERIOD, Period
from wattline.warehouse.reports.terms import hourly_price, is_surplus_hour

# Time-of-day buckets mapped to their end hour.
DAY_PARTS = {"Night (00-06)": 6, "Morning (06-12)": 12, "Afternoon (12-18)": 18}
LAST_DAY_PART = "Evening (18-24)"


def surplus_temporal_pattern(balance: DataFrame) -> DataFrame:
    """Compute surplus frequency by region, month and hour across all years for a heat map.

    Despite their names, the ``15min_intervals`` columns count hourly rows.
    """
    price = hourly_price()
    is_surplus = is_surplus_hour()
    surplus_count = count_if(is_surplus)
    negative_count = count_if(is_surplus & (price < 0))
    surplus_price = avg_where(is_surplus, price)
    deficit_price = avg_where(~is_surplus, price)
    surplus_residual_load = when(is_surplus, col("avg_residual_load_mwh"))
    return balance.groupBy(
        "region_id",
        col("month").alias("month_num"),
        month_name("month").alias("month_name"),
        "hour_berlin",
    ).agg(
        bucketize("hour_berlin", DAY_PARTS, LAST_DAY_PART).alias("time_period"),
        count("*").alias("total_15min_intervals"),
        surplus_count.alias("surplus_15min_intervals"),
        rounded_percent(surplus_count, count("*")).alias("surplus_rate_pct"),
        avg_where(is_surplus, "supply_ratio").alias("avg_supply_ratio_surplus"),
        avg_where(~is_surplus, "supply_ratio").alias("avg_supply_ratio_deficit"),
        surplus_price.alias("avg_price_surplus"),
        deficit_price.alias("avg_price_deficit"),
        or_zero(round_half_up(percent_change(deficit_price, surplus_price))).alias(
            "price_diff_pct"
        ),
        negative_count.alias("negative_price_in_surplus"),
        rounded_percent(negative_count, surplus_count).alias(
            "negative_price_rate_in_surplus_pct"
        ),
        avg(surplus_residual_load).alias("avg_residual_load_surplus"),
        F.min(surplus_residual_load).alias("min_residual_load_surplus"),
    )


def monthly_surplus_distribution(
    balance: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Count surplus hours and days by region and month, with average surplus/non-surplus prices."""
    is_surplus = is_surplus_hour()
    day = dayofmonth("date")
    total_count = count("*")
    surplus_count = count_if(is_surplus)
    total_days = count_distinct_small(day)
    surplus_days = count_distinct_small(when(is_surplus, day))
    surplus_price = round_half_up(avg_where(is_surplus, hourly_price()))
    non_surplus_price = round_half_up(avg_where(~is_surplus, hourly_price()))
    period_df = balance.filter(in_period("date", period))
    return period_df.groupBy("region_id", "year", "month").agg(
        month_name("month").alias("month_name"),
        year_month("year", "month").alias("year_month"),
        total_count.alias("total_intervals"),
        surplus_count.alias("surplus_intervals"),
        (total_count - surplus_count).alias("non_surplus_intervals"),
        rounded_percent(surplus_count, total_count).alias("surplus_pct"),
        surplus_price.alias("avg_price_surplus"),
        non_surplus_price.alias("avg_price_non_surplus"),
        round_half_up(surplus_price - non_surplus_price).alias(
            "price_diff_surplus_vs_non"
        ),
        surplus_days.alias("surplus_days"),
        total_days.alias("total_days"),
        rounded_percent(surplus_days, total_days).alias("surplus_days_pct"),
    )
