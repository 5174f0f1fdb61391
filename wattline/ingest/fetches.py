"""Read the stored API responses for a given dataset and period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wattline.ingest import chunks
from wattline.ingest.catalog import series_by_filter
from wattline.ingest.chunks import CHUNK_KEY, SERIES_KEY
from wattline.market import Period
from wattline.operators.lookup import LookupTable
from wattline.session import checkpointed
from wattline.sources.delivery import Delivery
from wattline.sources.schemas import CHUNK_INDEXES, CHUNK_PAYLOADS, SERIES_CATALOG


class Fetches:
    """Builds a dataset's fetch plan once, then reads and parses only the planned payloads.

    With ``for_export``, a series that ended before the period contributes only its last chunk.
    """

    def __init__(
        self, delivery: Delivery, dataset: str, period: Period, for_export: bool = False
    ) -> None:
        self._series = series_by_filter(delivery.read(SERIES_CATALOG), dataset)
        index_responses, self._payloads = (
            delivery.read(name).join(self._series, "filter_id", "left_semi")
            for name in (CHUNK_INDEXES, CHUNK_PAYLOADS)
        )
        self._indexes = checkpointed(chunks.get_latest_indexes(index_responses))
        plan = chunks.build_fetch_plan(self._indexes, period)
        self._plan = LookupTable(
            plan.filter("for_export") if for_export else plan, CHUNK_KEY
        )
        # Filter on the plan's time range so the scan can prune files before the join.
        min_chunk_ms, max_chunk_ms = self._plan.entries.agg(
            F.min("chunk_ms"), F.max("chunk_ms")
        ).first()
        payloads_in_range = self._payloads.filter(
            col("chunk_ms").between(min_chunk_ms, max_chunk_ms)
        )
        self._parsed = chunks.parse_payloads(
            self._plan.join_to(payloads_in_range, "left_semi")
        )

    def items(self) -> DataFrame:
        """Return the valid items from the planned chunks."""
        return chunks.explode_payload_items(self._parsed, self._series)

    def problems(self) -> DataFrame:
        """Return the chunks and series that ingestion skips for lack of a valid payload or index."""
        missing_chunks = chunks.find_missing_chunks(self._plan.entries, self._parsed)
        requested_series = self._indexes.select(SERIES_KEY).union(
            self._payloads.select(SERIES_KEY)
        )
        indexed_series = self._indexes.filter(col("timestamps").isNotNull())
        unindexed_series = requested_series.distinct().join(
            indexed_series, SERIES_KEY, "left_anti"
        )
        return missing_chunks.unionByName(
            unindexed_series.withColumn("reason", lit("no_usable_index")),
            allowMissingColumns=True,
        )
