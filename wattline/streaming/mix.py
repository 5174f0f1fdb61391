"""Streaming upserts of raw generation data into the energy mix mart."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattline.functions.clock import local_date, local_dates_pruning_filter
from wattline.operators.latest import latest
from wattline.sources.schemas import RAW_GENERATION
from wattline.sources.tables import Batch
from wattline.streaming.sink import Sink
from wattline.warehouse.current import GENERATION_KEY, GENERATION_PRECEDENCE
from wattline.warehouse.marts import arranged_energy_mix
from wattline.warehouse.models import (
    MIX,
    MODELS,
    UPDATED_AT_COLUMN,
    compute_model,
    with_updated_at,
)


def _deduplicate_mix_rows(rows: DataFrame) -> DataFrame:
    return latest(rows, GENERATION_KEY, [*GENERATION_PRECEDENCE, UPDATED_AT_COLUMN])


def start_mix_upsert(
    generation: DataFrame,
    load_lookups: Callable[[], Mapping[str, DataFrame]],
    sink: Sink,
) -> StreamingQuery:
    """Upsert streamed raw generation into the mix mart, which builds and refreshes may share.

    ``load_lookups`` returns raw consumption and prices keyed by table name. It is called for each
    micro-batch to pick up new files, and the scans are pruned to the dates in that batch.
    A late-arriving older version never replaces the stored one, so the mart matches a full refresh
    regardless of arrival order. The batch that creates the mart, usually the whole backlog, needs
    no merge and is shuffled only once.
    """
    mart = sink.table(MIX, MODELS[MIX].time, MODELS[MIX].then_by)

    def process_batch(rows: DataFrame, batch: Batch) -> None:
        if mart.has_batch(batch):
            return
        dates = [
            day
            for (day,) in rows.select(local_date("timestamp_utc")).distinct().collect()
        ]
        date_filter = local_dates_pruning_filter("timestamp_utc", dates)
        lookups = {name: df.filter(date_filter) for name, df in load_lookups().items()}
        raw_tables = {RAW_GENERATION: rows, **lookups}
        if mart.exists():
            updates = with_updated_at(compute_model(MIX, raw_tables))
            mart.upsert(
                updates,
                GENERATION_KEY,
                _deduplicate_mix_rows,
                batch,
                ignoring=[UPDATED_AT_COLUMN],
            )
        else:
            staged = (compute_model(name, raw_tables) for name in MODELS[MIX].reads)
            mart.overwrite(
                with_updated_at(arranged_energy_mix(*staged, mart.layout)), batch
            )

    return sink.start(MIX, generation, process_batch)
