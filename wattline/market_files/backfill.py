"""Backfill gaps in the raw generation table from manually downloaded files."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattline.functions.clock import instant
from wattline.ingest.catalog import series_by_name
from wattline.ingest.load import RawZone, raw_columns
from wattline.market import ENERGY_TYPES
from wattline.market_files.frame import FRAME_KEY, get_latest_generation
from wattline.market_files.lines import MarketFiles
from wattline.sources.schemas import RAW_GENERATION
from wattline.sources.tables import Table


def get_downloaded_readings(files: MarketFiles) -> DataFrame:
    """Unpivot the latest generation to one row per region, timestamp and type, dropping nulls."""
    wide_df = get_latest_generation(files, ENERGY_TYPES)
    long_df = wide_df.unpivot(FRAME_KEY, list(ENERGY_TYPES), "energy_type", "value_mwh")
    return long_df.filter(col("value_mwh").isNotNull())


def backfill_generation(
    files: MarketFiles, catalog_df: DataFrame, raw_zone: RawZone, folder: str
) -> DataFrame:
    """Append downloaded readings that are missing from the raw generation table and return them.

    All candidate rows are staged as a table in ``folder``. Existing rows are never updated, even
    if their value is null. The backfill is idempotent.
    """
    loaded_at = instant(datetime.now(UTC).replace(tzinfo=None))
    candidates_df = (
        get_downloaded_readings(files)
        .join(
            series_by_name(catalog_df), col("energy_type") == col("series_name"), "left"
        )
        .select(
            raw_columns("start_utc", loaded_at, "energy_type", "value_mwh", "category")
        )
    )
    return raw_zone.append_missing(
        RAW_GENERATION, Table(raw_zone.spark, folder).replace(candidates_df)
    )
