"""Deduplicate the lake's overlapping files and publish them as plain partitioned Parquet.

Downstream tools need only the path: ``<dataset>/type=<series>/year=<UTC year>/*.parquet``.
"""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from wattline.functions.columns import first_match
from wattline.ingest.catalog import series_by_name
from wattline.ingest.chunks import READING_KEY
from wattline.ingest.lake import Lake
from wattline.ingest.load import FILE_ORDER
from wattline.market import DATASETS
from wattline.operators.latest import latest
from wattline.session import run_concurrently

log = logging.getLogger(__name__)

_PUBLISHED_SCHEMA = """
    region_id bigint, reading_utc timestamp_ntz, reading double, written_at timestamp_ntz,
    type string, year int"""


def publish_readings(
    readings: DataFrame, catalog: DataFrame, folder: str
) -> dict[str, int]:
    """Upsert lake readings into the published tables and return skipped row counts by reason.

    The latest file takes precedence, with ties broken by the highest reading, so runs are
    idempotent and order-independent. Partitions without new or revised readings aren't rewritten.
    """
    spark = readings.sparkSession
    has_timestamp = col("reading_utc").isNotNull()
    deduplicate = partial(latest, keys=READING_KEY, precedence=FILE_ORDER)

    def upsert(dataset: str) -> None:
        df = readings.filter(has_timestamp).join(
            series_by_name(catalog, dataset), "series_name"
        )
        latest_readings = deduplicate(df.select(*READING_KEY, *FILE_ORDER))
        Lake(spark, folder).table(dataset).upsert(
            latest_readings, READING_KEY, deduplicate
        )

    def count_skipped() -> dict[str, int]:
        reasons = {
            "no_timestamp": ~has_timestamp,
            "unknown_series": isnull("is_generation"),
        }
        enriched = readings.join(series_by_name(catalog), "series_name", "left")
        return dict(
            enriched.groupBy(first_match(reasons, None)).count().dropna().collect()
        )

    skipped, *_ = run_concurrently(
        spark, [count_skipped, *(partial(upsert, d) for d in DATASETS)]
    )
    if skipped:
        log.warning("left out of %s: %s", folder, skipped)
    return skipped


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published readings as plain Parquet; dataset, series and year come from the path."""

    def read_dataset(dataset: str) -> DataFrame:
        return (
            spark.read.schema(_PUBLISHED_SCHEMA)
            .parquet(f"{folder}/{dataset}")
            .withColumns({"series_name": col("type"), "dataset": lit(dataset)})
            .select(*READING_KEY, "dataset", "year", "reading", "written_at")
        )

    return reduce(DataFrame.union, map(read_dataset, DATASETS))
