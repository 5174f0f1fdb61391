"""Ingest, load and export jobs exposed as queries on a delivery folder.

Each query writes its job's output to a new folder under the shared folder and reads it back.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wattline.functions.clock import instant
from wattline.ingest.chunks import READING_KEY, build_fetch_plan, get_latest_indexes
from wattline.ingest.exports import export_generation, export_prices
from wattline.ingest.gates import Night, validate_and_load
from wattline.ingest.lake import Lake, ingest
from wattline.ingest.load import (
    RAW_TABLE_BY_DATASET,
    RawZone,
    load_years,
    preview_generation_load,
)
from wattline.ingest.publish import publish_readings, read_published
from wattline.market import CONSUMPTION, GENERATION, INGEST_PERIOD, PRICE, Period
from wattline.session import new_run_folder
from wattline.sources.delivery import Delivery
from wattline.sources.schemas import (
    CHUNK_INDEXES,
    LAKE_READINGS,
    RAW_GENERATION,
    SERIES_CATALOG,
)


def chunk_fetch_plan(
    spark: SparkSession, data_dir: str, period: Period = INGEST_PERIOD
) -> DataFrame:
    """Return the chunks to fetch for a period, based on each series' latest usable index."""
    index_polls = Delivery(spark, data_dir).read(CHUNK_INDEXES)
    return build_fetch_plan(get_latest_indexes(index_polls), period)


def _ingest_and_read(
    spark: SparkSession, data_dir: str, dataset: str, period: Period
) -> DataFrame:
    lake = Lake(spark, new_run_folder(spark))
    ingest(Delivery(spark, data_dir), lake, dataset, period)
    year = F.year("reading_utc").alias("year")
    return lake.readings(dataset).select(*READING_KEY, "reading", year)


def ingest_generation_to_lake(
    spark: SparkSession, data_dir: str, period: Period = INGEST_PERIOD
) -> DataFrame:
    """Ingest the fetched chunks and return the lake's generation readings."""
    return _ingest_and_read(spark, data_dir, GENERATION, period)


def ingest_consumption_to_lake(
    spark: SparkSession, data_dir: str, period: Period = INGEST_PERIOD
) -> DataFrame:
    """Ingest the fetched chunks and return the lake's consumption readings."""
    return _ingest_and_read(spark, data_dir, CONSUMPTION, period)


def ingest_prices_to_lake(
    spark: SparkSession, data_dir: str, period: Period = INGEST_PERIOD
) -> DataFrame:
    """Ingest the fetched chunks and return the lake's day-ahead prices."""
    return _ingest_and_read(spark, data_dir, PRICE, period)


def _load_and_read(
    spark: SparkSession, data_dir: str, dataset: str, year: int | None
) -> DataFrame:
    delivery = Delivery(spark, data_dir)
    raw_zone = RawZone(spark, new_run_folder(spark))
    table_name = RAW_TABLE_BY_DATASET[dataset]
    raw_zone.start_from(delivery, table_name)
    load_years(
        delivery.read(LAKE_READINGS),
        delivery.read(SERIES_CATALOG),
        raw_zone,
        dataset,
        year,
    )
    return raw_zone.table(table_name).read().drop("loaded_at")


def load_generation_years(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return raw generation after reloading every year in the lake, or only ``year``."""
    return _load_and_read(spark, data_dir, GENERATION, year)


def load_consumption_years(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return raw consumption after reloading every year in the lake, or only ``year``."""
    return _load_and_read(spark, data_dir, CONSUMPTION, year)


def load_prices_years(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return raw prices after reloading every year in the lake, or only ``year``."""
    return _load_and_read(spark, data_dir, PRICE, year)


def load_generation_preview(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Count the raw generation timestamps that a load would keep, revise, add or delete."""
    read = Delivery(spark, data_dir).read
    return preview_generation_load(
        read(LAKE_READINGS), read(SERIES_CATALOG), read(RAW_GENERATION), year
    )


def gated_lake_load(
    spark: SparkSession, data_dir: str, night: Night = Night()
) -> DataFrame:
    """Return every lake reading with its quality gate outcome: loaded, or the quarantine reason."""
    delivery = Delivery(spark, data_dir)
    loaded, quarantined = validate_and_load(
        delivery.read(LAKE_READINGS),
        delivery.read(SERIES_CATALOG),
        new_run_folder(spark),
        night,
    )
    return loaded.unionByName(quarantined)


def lake_compact_and_publish(
    spark: SparkSession, data_dir: str, previous_run: datetime = datetime(2023, 12, 1)
) -> DataFrame:
    """Publish files older than ``previous_run``, upsert the rest, and read the result by path."""
    delivery = Delivery(spark, data_dir)
    folder = new_run_folder(spark)
    readings = delivery.read(LAKE_READINGS)
    in_previous_run = col("written_at") < instant(previous_run)
    for batch_filter in (in_previous_run, ~in_previous_run):
        publish_readings(
            readings.filter(batch_filter), delivery.read(SERIES_CATALOG), folder
        )
    return read_published(spark, folder)


def api_generation_export(
    spark: SparkSession, data_dir: str, period: Period = INGEST_PERIOD
) -> DataFrame:
    """Export all generation series to one wide CSV with zero-filled gaps, and read it back."""
    return export_generation(Delivery(spark, data_dir), new_run_folder(spark), period)


def api_prices_export(
    spark: SparkSession, data_dir: str, period: Period = INGEST_PERIOD
) -> DataFrame:
    """Export day-ahead prices to CSV and read them back. Unpublished quarter-hours are null."""
    return export_prices(Delivery(spark, data_dir), new_run_folder(spark), period)
