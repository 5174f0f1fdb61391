"""CSV exports built directly from API chunks.

Unlike the data lake, exports reflect the chunks as last fetched: a later null overwrites an
earlier value, and chunks are exported in full even if they extend beyond the period.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wattline.functions.clock import from_epoch_millis
from wattline.functions.numeric import or_zero
from wattline.ingest.chunks import ITEM_ORDER
from wattline.ingest.fetches import Fetches
from wattline.market import (
    ENERGY_TYPES,
    GENERATION,
    INGEST_PERIOD,
    PRICE,
    PRICE_SERIES,
    Period,
)
from wattline.operators.latest import latest
from wattline.sources.csv_export import read_export, write_export
from wattline.sources.delivery import Delivery


def _get_latest_items(items: DataFrame, *keys: str) -> DataFrame:
    return latest(items.select(*keys, *ITEM_ORDER, "reading"), keys, ITEM_ORDER)


def pivot_generation(items: DataFrame) -> DataFrame:
    """Pivot to one row per region and timestamp, with a column per energy type (0 if missing)."""
    return (
        _get_latest_items(items, "region_id", "series_name", "epoch_ms")
        .groupBy("region_id", "epoch_ms")
        .agg(
            from_epoch_millis("epoch_ms").alias("timestamp_utc"),
            *(
                or_zero(F.max(when(col("series_name") == name, col("reading")))).alias(
                    name
                )
                for name in ENERGY_TYPES
            ),
        )
    )


def day_ahead_prices(items: DataFrame) -> DataFrame:
    """Return the latest day-ahead price per region and timestamp. Unpublished prices stay null."""
    day_ahead = items.filter(col("series_name") == PRICE_SERIES)
    return _get_latest_items(day_ahead, "region_id", "epoch_ms").select(
        "region_id",
        from_epoch_millis("epoch_ms").alias("timestamp_utc"),
        "epoch_ms",
        col("reading").alias("price_eur_mwh"),
    )


def _round_trip(df: DataFrame, folder: str) -> DataFrame:
    write_export(df, folder)
    return read_export(df.sparkSession, folder, df.schema)


def export_generation(
    delivery: Delivery, folder: str, period: Period = INGEST_PERIOD
) -> DataFrame:
    """Export all generation series in wide format to a new folder, and read the export back."""
    items = Fetches(delivery, GENERATION, period, for_export=True).items()
    return _round_trip(pivot_generation(items), folder).drop("epoch_ms")


def export_prices(
    delivery: Delivery, folder: str, period: Period = INGEST_PERIOD
) -> DataFrame:
    """Export day-ahead prices to a new folder, and read the export back."""
    items = Fetches(delivery, PRICE, period, for_export=True).items()
    return _round_trip(day_ahead_prices(items), folder)
