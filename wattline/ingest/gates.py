"""Data quality checks applied to lake readings before they are loaded."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    hour,
    isnull,
    lag,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wattline.functions.clock import period_index
from wattline.functions.columns import first_match, holds
from wattline.ingest.catalog import series_by_name
from wattline.ingest.load import FILE_ORDER
from wattline.market import STEP
from wattline.session import checkpointed, run_concurrently
from wattline.sources.layout import Layout
from wattline.sources.tables import Table

LOADED_OUTCOME = "loaded"

_READING_COLUMNS = ["region_id", "series_name", "written_at", "reading_utc", "reading"]
_SERIES_KEY = ["region_id", "series_name"]
_EXPLODE_BATCH_SIZE = 100_000
_LOADED_LAYOUT = Layout.by_time("reading_utc", "year")


@dataclass(frozen=True)
class Night:
    """The UTC hours without sunlight, from ``start_hour`` to ``end_hour`` (exclusive)."""

    start_hour: int = 22
    end_hour: int = 5

    def contains(self, instant: str) -> Column:
        """Return whether the timestamp is within the night hours, which may span midnight."""
        hours_since_start = pmod(hour(instant) - self.start_hour, 24)
        return hours_since_start < (self.end_hour - self.start_hour) % 24


def _validate_versions(versions: DataFrame, night: Night) -> DataFrame:
    """Add each distinct reading's ``outcome`` and the per-day columns used for gap detection.

    A single shuffle by region and day covers all three cross-row calculations: duplicate
    detection, the previous timestamp and total generation per timestamp. Rows with a null
    timestamp or an unknown series don't depend on other rows, so they are distributed by hash.
    """
    timestamp = col("reading_utc")
    reading = col("reading")
    series = col("series_name")
    is_known = col("is_generation").isNotNull()
    day = when(is_known, period_index(timestamp, timedelta(days=1)))
    partition_keys = ["region_id", "day"]
    series_window = Window.partitionBy(*partition_keys, series)
    previous_utc = lag(timestamp).over(
        series_window.orderBy(timestamp, *map(desc, FILE_ORDER))
    )
    is_kept = (
        is_known & timestamp.isNotNull() & ~timestamp.eqNullSafe(col("previous_utc"))
    )
    deduplicated_generation = when(is_kept & col("is_generation"), reading)
    failure_conditions = {
        "no_timestamp": timestamp.isNull(),
        "unknown_series": ~is_known,
        "repeat": ~is_kept,
        "solar_at_night": (series == "photovoltaics")
        & (reading != 0)
        & night.contains(timestamp),
        "negative_total": col("is_generation") & (col("total") < 0),
        "load_not_positive": (series == "grid_load") & (reading <= 0),
    }
    return (
        versions.withColumn("day", coalesce(day, xxhash64(*_READING_COLUMNS)))
        .repartition(*partition_keys)
        .withColumn("previous_utc", previous_utc)
        .withColumn("last_of_day", F.max(timestamp).over(series_window))
        .withColumn(
            "total",
            F.sum(deduplicated_generation).over(
                Window.partitionBy(*partition_keys, timestamp)
            ),
        )
        .withColumns(
            {
                "outcome": first_match(failure_conditions, LOADED_OUTCOME),
                "is_kept": is_kept,
            }
        )
        .drop("day", "total", "is_generation", "category")
    )


def apply_quality_gates(
    readings: DataFrame, catalog: DataFrame, night: Night = Night()
) -> DataFrame:
    """Label each reading with an ``outcome``: ``loaded``, or the first quality gate it fails.

    The gates are ``no_timestamp``, ``unknown_series``, ``repeat``, ``solar_at_night``,
    ``negative_total`` and ``load_not_positive``. ``after_gap`` flags a reading more than
    15 minutes after the previous one in its series; gaps never cause a reading to be rejected.

    The lake is scanned once. Exact duplicates are collapsed into counts before the shuffle and
    exploded back into rows at the end.
    """
    counts = readings.groupBy(_READING_COLUMNS).agg(count("*").alias("copies"))
    enriched = counts.join(series_by_name(catalog), "series_name", "left")
    versions = checkpointed(_validate_versions(enriched, night))

    is_kept = col("is_kept")
    is_first_of_day = col("is_kept") & isnull("previous_utc")
    previous_day_last_utc = lag("last_of_day").over(
        Window.partitionBy(_SERIES_KEY).orderBy("reading_utc")
    )
    first_of_day = versions.filter(is_first_of_day).withColumn(
        "previous_utc", previous_day_last_utc
    )
    is_exact_duplicate = is_kept & (col("copy") > 0)
    is_after_gap = col("reading_utc") - col("previous_utc") > STEP
    return _explode_copies(
        versions.filter(~is_first_of_day).union(first_of_day)
    ).select(
        *_READING_COLUMNS,
        when(is_exact_duplicate, "repeat").otherwise(col("outcome")).alias("outcome"),
        holds(is_kept & ~is_exact_duplicate & is_after_gap).alias("after_gap"),
    )


def _explode_copies(versions: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, indexed by ``copy``. Two explodes keep the arrays small."""
    last_index = col("copies") - 1
    start = col("start")
    batch_starts = explode(sequence(lit(0), last_index, lit(_EXPLODE_BATCH_SIZE)))
    copy_indexes = explode(
        sequence(start, least(start + _EXPLODE_BATCH_SIZE - 1, last_index))
    )
    return versions.withColumn("start", batch_starts).withColumn("copy", copy_indexes)


def validate_and_load(
    readings: DataFrame, catalog: DataFrame, folder: str, night: Night = Night()
) -> tuple[DataFrame, DataFrame]:
    """Validate all readings, then write the ``loaded`` and ``quarantine`` tables.

    Returns both tables as written. The first can be passed to ``load_years``.
    """
    spark = readings.sparkSession
    checked = apply_quality_gates(readings, catalog, night)
    is_valid = col("outcome") == LOADED_OUTCOME
    tables = {
        Table(spark, f"{folder}/loaded", _LOADED_LAYOUT): checked.filter(is_valid),
        Table(spark, f"{folder}/quarantine"): checked.filter(~is_valid),
    }
    writes = [partial(table.replace, df) for table, df in tables.items()]
    loaded, quarantined = run_concurrently(spark, writes)
    return loaded, quarantined
