"""Streaming ingestion of chunk responses into a table of the latest readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wattline.functions.columns import first_match
from wattline.ingest import chunks
from wattline.ingest.catalog import series_by_filter
from wattline.sources.tables import Batch
from wattline.streaming.sink import Sink

READINGS = "readings"
QUARANTINE = "set_aside"


def _get_rejected_payloads(parsed: DataFrame, series: DataFrame) -> DataFrame:
    """Return rejected payloads in full, with a ``reason`` column for troubleshooting."""
    rejection_rules = {
        "unknown_filter": col("series_name").isNull(),
        "unusable_payload": col("series").isNull(),
    }
    return (
        parsed.join(series, "filter_id", "left")
        .select(
            *parsed.drop("series").columns,
            first_match(rejection_rules, None).alias("reason")
        )
        .filter(col("reason").isNotNull())
    )


def start_chunk_ingest(
    payloads: DataFrame, catalog: DataFrame, sink: Sink
) -> StreamingQuery:
    """Upsert readings from payloads, keeping the latest fetch regardless of arrival order."""
    series = series_by_filter(catalog)
    readings = sink.table(READINGS, "reading_utc")
    quarantine = sink.table(QUARANTINE)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Parallelize parsing: a batch is often one or two files, and the shuffle costs far less.
        parsed = chunks.parse_payloads(batch_df.repartition("fetch_id"))
        if not quarantine.has_batch(batch):
            quarantine.append(_get_rejected_payloads(parsed, series), batch)
        if not readings.has_batch(batch):
            updates = chunks.get_latest_readings(
                chunks.explode_payload_items(parsed, series)
            )
            readings.upsert(updates, chunks.READING_KEY, chunks.later_fetches, batch)

    return sink.start(READINGS, payloads, process_batch)
