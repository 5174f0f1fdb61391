"""Shared column expressions and constants for hourly and daily report metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from wattline.functions.columns import ColumnOrName
from wattline.functions.numeric import rounded_percent
from wattline.market import HOURS_PER_DAY

DAY_KEY = ["region_id", "date"]
# Minimum number of hours wind and solar must cover demand for a day to count as green.
GREEN_DAY_HOURS = 12


def hourly_price() -> Column:
    """Return the average price column of the hourly balance."""
    return col("avg_price_eur_mwh")


def is_surplus_hour() -> Column:
    """Return whether generation exceeded load. Never null; false when load is missing."""
    return col("is_surplus") == 1


def is_green_hour() -> Column:
    """Return whether wind and solar covered demand. Null (not green) if residual load is null."""
    return col("avg_residual_load_mwh") < 0


def green_flag() -> Column:
    return when(is_green_hour(), "Green").otherwise("Non-Green").alias("green_flag")


def is_green_day() -> Column:
    """Return whether a daily summary row has at least ``GREEN_DAY_HOURS`` green hours."""
    return col("renewable_sufficient_hours") >= GREEN_DAY_HOURS


def net_balance() -> Column:
    """Return generation minus load, or null if load is null."""
    return col("total_generation_mwh") - col("total_grid_load_mwh")


def percent_of_day(hours: ColumnOrName) -> Column:
    """Return ``hours`` as a rounded percentage of 24, even on DST-change or incomplete days."""
    return rounded_percent(hours, lit(HOURS_PER_DAY))
