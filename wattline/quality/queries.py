"""Data quality checks exposed as queries on a delivery folder."""

from pyspark.sql import DataFrame, SparkSession

from wattline.ingest.chunks import find_missing_chunks, parse_payloads
from wattline.ingest.queries import chunk_fetch_plan
from wattline.market import INGEST_PERIOD, Period
from wattline.market_files.frame import market_frame
from wattline.market_files.lines import MarketFiles, irregular_steps
from wattline.quality import files, raw_tables
from wattline.quality.declared import run_declared_tests
from wattline.sources.delivery import Delivery
from wattline.sources.schemas import CHUNK_PAYLOADS, RAW_GENERATION, SERIES_CATALOG
from wattline.warehouse.staging import stage_generation


def _files(spark: SparkSession, data_dir: str) -> MarketFiles:
    return MarketFiles.delivered(Delivery(spark, data_dir))


def dq_table_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and time range of each raw table, per year."""
    return raw_tables.table_volumes(Delivery(spark, data_dir).raw_tables())


def dq_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the key columns and the main measure of each raw table, per year."""
    return raw_tables.null_counts(Delivery(spark, data_dir).raw_tables())


def dq_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly minimum, maximum and mean of generation, load and price."""
    return raw_tables.value_ranges(Delivery(spark, data_dir).raw_tables())


def dq_time_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than 15 minutes in the raw generation, load and price series."""
    return raw_tables.find_time_gaps(Delivery(spark, data_dir).raw_tables())


def dq_series_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, duplicate and conflicting timestamps per generation series and year."""
    return raw_tables.check_series_continuity(
        Delivery(spark, data_dir).read(RAW_GENERATION)
    )


def dq_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays and the number of rows a weekly refresh misses, per table and month."""
    return raw_tables.arrival_delays(Delivery(spark, data_dir).raw_tables())


def dq_catalog_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the energy types and categories in raw generation against the series catalog."""
    read = Delivery(spark, data_dir).read
    return raw_tables.check_catalog_consistency(
        read(RAW_GENERATION), read(SERIES_CATALOG)
    )


def dq_generation_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect isolated generation readings that are many times higher than both neighbours."""
    staged = stage_generation(Delivery(spark, data_dir).read(RAW_GENERATION))
    return raw_tables.detect_generation_spikes(staged)


def approx_series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct readings per energy type and year as a cheap check for duplicate loads."""
    return raw_tables.estimate_coverage(Delivery(spark, data_dir).read(RAW_GENERATION))


def dq_declared_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of every declared test. Any failure also fails the ``test`` command."""
    return run_declared_tests(Delivery(spark, data_dir).raw_tables())


def dq_missing_chunks(
    spark: SparkSession, data_dir: str, period: Period = INGEST_PERIOD
) -> DataFrame:
    """Find planned chunks that have no usable payload and need to be refetched."""
    payloads = Delivery(spark, data_dir).read(CHUNK_PAYLOADS)
    return find_missing_chunks(
        chunk_fetch_plan(spark, data_dir, period), parse_payloads(payloads)
    )


def dq_csv_clock_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify deviations from the files' 15-minute interval as clock changes, gaps or overlaps."""
    return irregular_steps(_files(spark, data_dir).readable())


def dq_csv_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and negative values per file and column, and repaired end times per file."""
    return files.profile_columns(_files(spark, data_dir))


def dq_residual_load_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the published residual load with load minus wind and solar, per region."""
    return files.residual_load_error(market_frame(_files(spark, data_dir)))


def csv_warehouse_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile generation in the CSV files with the warehouse, per series and month."""
    staged = stage_generation(Delivery(spark, data_dir).read(RAW_GENERATION))
    return files.reconcile_generation(_files(spark, data_dir), staged)
