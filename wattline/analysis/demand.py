"""Analyses of demand and residual load (demand minus wind and solar generation).

All analyses take staged consumption and deduplicate it to the current reading per 15-minute
interval. Months, years and hours are in local time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, explode, greatest, lit

from wattline.functions.calendar import lag_one_year, month_start
from wattline.functions.clock import local_date, local_hour
from wattline.functions.numeric import percent, sum_where
from wattline.market import STEPS_PER_HOUR
from wattline.operators.runs import find_consecutive_runs
from wattline.warehouse.current import current_consumption

EXPANSION_FACTORS = (1.0, 1.25, 1.5, 2.0, 3.0)


def _filter_valid_load(consumption_df: DataFrame) -> DataFrame:
    """Return deduplicated readings with a positive grid load and a non-null residual load."""
    is_valid = (col("grid_load") > 0) & col("residual_load").isNotNull()
    return current_consumption(consumption_df).filter(is_valid)


def residual_load_trend(consumption_df: DataFrame) -> DataFrame:
    """Compute the backup energy and peak power needed beyond wind and solar per region and month.

    Surplus and backup energy are summed separately because a surplus in one interval does not
    offset demand in another.
    """
    residual = col("residual_load")
    share = col("backup_share_pct")
    backup_mwh = sum_where(residual > 0, residual)
    prior_year_share = lag_one_year(share, ["region_id"], "month_start")
    return (
        _filter_valid_load(consumption_df)
        .groupBy(
            "region_id", month_start(local_date("timestamp_utc")).alias("month_start")
        )
        .agg(
            count("*").alias("intervals"),
            F.sum("grid_load").alias("load_mwh"),
            backup_mwh.alias("backup_mwh"),
            sum_where(residual < 0, -residual).alias("surplus_mwh"),
            (STEPS_PER_HOUR * F.max(residual)).alias("peak_residual_mw"),
            percent(backup_mwh, F.sum("grid_load")).alias("backup_share_pct"),
        )
        .withColumn("share_change_points", share - prior_year_share)
    )


def simulate_expansion(
    consumption_df: DataFrame, factors: Sequence[float] = EXPANSION_FACTORS
) -> DataFrame:
    """Simulate scaling wind and solar output by each factor, per region and year.

    Reports demand coverage, surplus energy and the peak backup power still required. Assumes
    unchanged weather and demand, and no storage or trade.
    """
    load = col("grid_load")
    residual = col("residual")
    wind_and_solar = load - col("residual_load")
    backup_mwh = sum_where(residual > 0, residual)
    return (
        _filter_valid_load(consumption_df)
        .withColumn("year", F.year(local_date("timestamp_utc")))
        .withColumn("factor", explode(lit([float(factor) for factor in factors])))
        .withColumn("residual", load - col("factor") * wind_and_solar)
        .groupBy("region_id", "year", "factor")
        .agg(
            count("*").alias("intervals"),
            percent(count_if(residual < 0), count("*")).alias("green_time_pct"),
            (100 - percent(backup_mwh, F.sum(load))).alias("covered_load_pct"),
            sum_where(residual < 0, -residual).alias("surplus_mwh"),
            (STEPS_PER_HOUR * greatest(F.max(residual), lit(0))).alias(
                "peak_backup_mw"
            ),
        )
    )


def hourly_load_profile(consumption_df: DataFrame) -> DataFrame:
    """Compute mean load per region, year and hour, in MW and as a percentage of the all-hours mean.

    Normalising removes overall demand growth, so years can be compared to detect peak shifts,
    such as heat pumps moving the peak into the evening. Non-positive loads are dropped as invalid.
    """
    year = F.year(local_date("timestamp_utc"))
    hour = local_hour("timestamp_utc")
    all_hours_mean = avg("mean_load_mw").over(Window.partitionBy("region_id", "year"))
    return (
        current_consumption(consumption_df)
        .filter(col("grid_load") > 0)
        .groupBy("region_id", year.alias("year"), hour.alias("hour"))
        .agg(
            count("*").alias("intervals"),
            (STEPS_PER_HOUR * avg("grid_load")).alias("mean_load_mw"),
        )
        .withColumn("relative_load_pct", percent("mean_load_mw", all_hours_mean))
    )


def green_spells(consumption_df: DataFrame) -> DataFrame:
    """Find consecutive runs of negative residual load, with their surplus energy and peak power."""
    residual = col("residual_load")
    readings_df = current_consumption(consumption_df)
    return find_consecutive_runs(
        readings_df, ["region_id"], "timestamp_utc", residual < 0, residual
    ).select(
        "region_id",
        "start_utc",
        "end_utc",
        "intervals",
        (-col("total")).alias("surplus_mwh"),
        (-STEPS_PER_HOUR * col("lowest")).alias("peak_surplus_mw"),
    )
