"""Query entry points that build warehouse tables from a delivery folder.

Each query computes its table from the raw tables, writes it to a new run folder under the shared
folder, and returns the stored result. For a persistent warehouse, use ``wattline.plans.nightly``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattline.market import STUDY_PERIOD, Period
from wattline.session import new_run_folder
from wattline.sources.delivery import Delivery, snapshot_as_of
from wattline.sources.schemas import RAW_GENERATION
from wattline.warehouse.models import MIX, STAGED_GENERATION, Warehouse, raw_inputs

PREVIOUS_RUN = datetime(2025, 1, 1)


def _materialize_model(
    spark: SparkSession, data_dir: str, name: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    raw_tables = Delivery(spark, data_dir).raw_tables(raw_inputs(name))
    return Warehouse(spark, new_run_folder(spark), period=period).rebuild(
        name, raw_tables
    )


def stg_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage non-null generation readings, adding local time and calendar columns."""
    return _materialize_model(spark, data_dir, "stg_generation")


def stg_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage consumption rows with a non-null grid load, adding local time and calendar columns."""
    return _materialize_model(spark, data_dir, "stg_consumption")


def stg_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage non-null prices, adding local time, calendar columns and a price category."""
    return _materialize_model(spark, data_dir, "stg_prices")


def dim_energy_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the energy types with their category, a renewable flag and a surrogate key."""
    return _materialize_model(spark, data_dir, "dim_energy_types")


def fct_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly generation versus load, with residual load, prices and a surplus flag."""
    return _materialize_model(spark, data_dir, "fct_energy_balance")


def mart_energy_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest generation per quarter-hour and type with load, price, share, revenue."""
    return _materialize_model(spark, data_dir, "mart_energy_mix")


def rpt_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily generation, load, surplus hours, prices and hours of renewable coverage."""
    return _materialize_model(spark, data_dir, "rpt_daily_summary")


def rpt_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly balance, classified by supply, renewable coverage and price level."""
    return _materialize_model(spark, data_dir, "rpt_hourly_summary")


def rpt_daily_residual_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily net balance and whether wind and solar met demand for at least 12 hours."""
    return _materialize_model(spark, data_dir, "rpt_daily_residual_load")


def rpt_green_energy_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return green-day KPIs for the full period and the latest year."""
    return _materialize_model(spark, data_dir, "rpt_green_energy_kpi")


def rpt_residual_load_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return green days, net balance and prices by year and by month."""
    return _materialize_model(spark, data_dir, "rpt_residual_load_analysis")


def rpt_hourly_distribution(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the hour-of-day profile of renewable coverage, load, generation and prices."""
    return _materialize_model(spark, data_dir, "rpt_hourly_distribution", period)


def rpt_residual_load_summary(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Summarize how often wind and solar covered demand, with one row per region."""
    return _materialize_model(spark, data_dir, "rpt_residual_load_summary", period)


def rpt_top_greenest_days(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return each region's top ten days by hours of renewable coverage."""
    return _materialize_model(spark, data_dir, "rpt_top_greenest_days", period)


def rpt_greenest_day_detail(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return each region's greenest day, broken down by hour and energy type."""
    return _materialize_model(spark, data_dir, "rpt_greenest_day_detail", period)


def rpt_negative_price_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count, magnitude, timing and surplus status of negative-price hours."""
    return _materialize_model(spark, data_dir, "rpt_negative_price_analysis")


def rpt_price_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly prices with their daily rank, deviation from the monthly mean and tier."""
    return _materialize_model(spark, data_dir, "rpt_price_analysis")


def rpt_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily prices in surplus and deficit hours, with renewable coverage and extremes."""
    return _materialize_model(spark, data_dir, "rpt_price_correlation")


def rpt_price_distribution(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return scatter plot data of hourly price versus load and generation."""
    return _materialize_model(spark, data_dir, "rpt_price_distribution", period)


def rpt_surplus_temporal_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return surplus frequency and prices by month and hour."""
    return _materialize_model(spark, data_dir, "rpt_surplus_temporal_pattern")


def rpt_monthly_surplus_distribution(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return monthly surplus hours and days, with average surplus and non-surplus prices."""
    return _materialize_model(
        spark, data_dir, "rpt_monthly_surplus_distribution", period
    )


def rpt_energy_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily generation, revenue and share of load per energy type."""
    return _materialize_model(spark, data_dir, "rpt_energy_mix_daily")


def rpt_renewable_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily renewable share with moving averages and day-over-day change."""
    return _materialize_model(spark, data_dir, "rpt_renewable_trend")


def rpt_energy_production_stacked(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return generation per type by day, month and year, with a load overlay."""
    return _materialize_model(spark, data_dir, "rpt_energy_production_stacked", period)
