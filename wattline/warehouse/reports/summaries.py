"""Hourly and daily summaries of the energy balance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, stddev_samp

from wattline.functions.calendar import FULL_CALENDAR, calendar_columns
from wattline.functions.columns import bucketize, first_match
from wattline.market import HOURS_PER_DAY
from wattline.warehouse.reports.terms import (
    DAY_KEY,
    hourly_price,
    is_green_hour,
    is_surplus_hour,
    percent_of_day,
)

# Lower bounds for supply ratio; upper bounds for residual load (MWh) and price (EUR/MWh).
SUPPLY_STATUSES = {"abundant": 1.2, "surplus": 1.0, "balanced": 0.95}
RENEWABLE_STATUSES = {"covered": 0, "ample": 5_000, "favourable": 10_000}
PRICE_TIERS = {"negative": 0, "low": 50, "medium": 100, "high": 150}


def hourly_summary(balance: DataFrame) -> DataFrame:
    """Add calendar columns and labels to the hourly balance. Null inputs get the default label."""
    supply_cases = {
        label: col("supply_ratio") > bound for label, bound in SUPPLY_STATUSES.items()
    }
    renewable_status = bucketize(
        "avg_residual_load_mwh", RENEWABLE_STATUSES, "backup_needed"
    )
    return balance.select(
        *DAY_KEY,
        "hour_berlin",
        *calendar_columns("date", FULL_CALENDAR),
        "total_generation_mwh",
        "total_grid_load_mwh",
        "avg_residual_load_mwh",
        "balance_gap_mwh",
        "supply_ratio",
        "is_surplus",
        "avg_price_eur_mwh",
        "min_price_eur_mwh",
        "max_price_eur_mwh",
        "negative_price_blocks",
        first_match(supply_cases, "deficit").alias("supply_status"),
        renewable_status.alias("renewable_status"),
        bucketize(hourly_price(), PRICE_TIERS, "very_high").alias("price_tier"),
    )


def daily_summary(balance: DataFrame) -> DataFrame:
    """Aggregate generation, load, surplus hours, prices and renewable coverage by region and day.

    Price metrics are computed from hourly averages. ``deficit_hours`` is 24 minus the surplus
    hours, so it includes hours with missing data.
    """
    generation_col = "total_generation_mwh"
    load_col = "total_grid_load_mwh"
    price = hourly_price()
    surplus_hours = count_if(is_surplus_hour())
    green_hours = count_if(is_green_hour())
    return balance.groupBy(DAY_KEY).agg(
        *calendar_columns("date", FULL_CALENDAR),
        F.sum(generation_col).alias("total_generation_mwh"),
        avg(generation_col).alias("avg_hourly_generation_mwh"),
        F.max(generation_col).alias("max_hourly_generation_mwh"),
        F.min(generation_col).alias("min_hourly_generation_mwh"),
        stddev_samp(generation_col).alias("stddev_generation_mwh"),
        F.sum(load_col).alias("total_grid_load_mwh"),
        avg(load_col).alias("avg_hourly_load_mwh"),
        F.max(load_col).alias("max_hourly_load_mwh"),
        F.min(load_col).alias("min_hourly_load_mwh"),
        F.sum("balance_gap_mwh").alias("total_balance_gap_mwh"),
        surplus_hours.alias("surplus_hours"),
        (HOURS_PER_DAY - surplus_hours).alias("deficit_hours"),
        percent_of_day(surplus_hours).alias("surplus_pct"),
        avg("supply_ratio").alias("avg_supply_ratio"),
        avg(price).alias("avg_price_eur_mwh"),
        F.min(price).alias("min_price_eur_mwh"),
        F.max(price).alias("max_price_eur_mwh"),
        count_if(price < 0).alias("negative_price_hours"),
        green_hours.alias("renewable_sufficient_hours"),
        percent_of_day(green_hours).alias("renewable_sufficient_pct"),
    )
