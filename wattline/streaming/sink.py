"""Output tables and checkpoints for streaming queries.

Readings arrive up to a year late, and a watermark would drop them. The streams therefore keep no
state in memory and merge each micro-batch into the target table instead. Each table records the
last batch committed by each stream, which makes writes idempotent when Spark replays a batch.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattline.sources.layout import DEFAULT_GRAIN, Layout
from wattline.sources.tables import Batch, Table

# Spark stores the query ID in the checkpoint and sets it on the thread that runs the micro-batches.
_STREAM_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class Sink:
    """A folder of streaming output tables, which several streams and a warehouse may share.

    Without a trigger ``interval`` such as ``"5 minutes"``, a stream processes the available data
    and stops. ``grain`` is the time partition granularity of new tables.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    grain: str = DEFAULT_GRAIN

    def table(
        self, name: str, time_col: str | None = None, then_by: Sequence[str] = ()
    ) -> Table:
        """Return the named table. Writers pass ``time_col`` if it is partitioned by time."""
        layout = Layout.by_time(time_col, self.grain, then_by) if time_col else Layout()
        return Table(self.spark, f"{self.folder}/{name}", layout)

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, Batch], None],
    ) -> StreamingQuery:
        """Run ``process_batch`` on each micro-batch, resuming from the named checkpoint."""

        def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty(_STREAM_ID_PROPERTY)
            process_batch(batch_df, Batch(query_id, batch_id))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(dispatch_batch)
            .option("checkpointLocation", f"{self.folder}/_progress/{name}")
            .trigger(**trigger)
            .start()
        )
