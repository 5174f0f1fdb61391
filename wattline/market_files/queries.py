"""Query entry points that run the market CSV jobs on a delivery folder.

Queries that write output use a new run folder under the shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from wattline.ingest.load import RawZone
from wattline.market import CONSUMPTION, GENERATION, PRICE
from wattline.market_files import frame
from wattline.market_files.backfill import backfill_generation
from wattline.market_files.cleaning import clean_files
from wattline.market_files.lines import LINE_ORDER, MarketFiles
from wattline.session import new_run_folder
from wattline.sources.delivery import Delivery
from wattline.sources.schemas import RAW_GENERATION, SERIES_CATALOG


def _files(spark: SparkSession, data_dir: str) -> MarketFiles:
    return MarketFiles.delivered(Delivery(spark, data_dir))


def csv_header_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's original headings and their normalized column names."""
    return _files(spark, data_dir).header_columns()


def csv_line_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's local start, repaired end and UTC start, handling DST transitions."""
    time_cols = ("start_local", "end_local", "end_repaired", "start_utc")
    return _files(spark, data_dir).with_times().select(*LINE_ORDER, *time_cols)


def csv_generation_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the generation files into a typed table with one column per energy type."""
    return clean_files(_files(spark, data_dir), GENERATION, new_run_folder(spark)).rows


def csv_consumption_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the consumption files into a typed table with one column per series."""
    return clean_files(_files(spark, data_dir), CONSUMPTION, new_run_folder(spark)).rows


def csv_prices_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the price files into a typed table with one row per line and bidding zone."""
    return clean_files(_files(spark, data_dir), PRICE, new_run_folder(spark)).rows


def csv_manual_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the raw generation table from the generation files and return the appended rows."""
    delivery = Delivery(spark, data_dir)
    folder = new_run_folder(spark)
    raw_zone = RawZone(spark, f"{folder}/raw")
    raw_zone.start_from(delivery, RAW_GENERATION)
    appended_df = backfill_generation(
        _files(spark, data_dir),
        delivery.read(SERIES_CATALOG),
        raw_zone,
        f"{folder}/backfill",
    )
    return appended_df.drop("loaded_at")


def market_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge generation, load and price on region and UTC time, adding the wind and solar share."""
    return frame.market_frame(_files(spark, data_dir))
