"""Registry of streaming jobs that read from a delivery directory, keyed by target table name."""

from functools import partial

from pyspark.sql.streaming import StreamingQuery

from wattline.sources import schemas
from wattline.sources.delivery import Delivery
from wattline.sources.layout import DEFAULT_GRAIN
from wattline.streaming.alerts import ALERTS, start_price_alerts
from wattline.streaming.hourly import HOURLY_TOTALS, start_hourly_totals
from wattline.streaming.mix import start_mix_upsert
from wattline.streaming.readings import READINGS, start_chunk_ingest
from wattline.streaming.sink import Sink
from wattline.warehouse.models import MIX


def _start_readings_stream(delivery: Delivery, sink: Sink) -> StreamingQuery:
    catalog_df = delivery.read(schemas.SERIES_CATALOG)
    return start_chunk_ingest(delivery.stream(schemas.CHUNK_PAYLOADS), catalog_df, sink)


def _start_mix_stream(delivery: Delivery, sink: Sink) -> StreamingQuery:
    read_static_tables = partial(
        delivery.raw_tables, [schemas.RAW_CONSUMPTION, schemas.RAW_PRICES]
    )
    return start_mix_upsert(
        delivery.stream(schemas.RAW_GENERATION), read_static_tables, sink
    )


def _start_hourly_totals_stream(delivery: Delivery, sink: Sink) -> StreamingQuery:
    return start_hourly_totals(*map(delivery.stream, schemas.RAW_TABLES), sink)


def _start_alerts_stream(delivery: Delivery, sink: Sink) -> StreamingQuery:
    return start_price_alerts(delivery.stream(schemas.RAW_PRICES), sink)


STREAMS = {
    READINGS: _start_readings_stream,
    MIX: _start_mix_stream,
    HOURLY_TOTALS: _start_hourly_totals_stream,
    ALERTS: _start_alerts_stream,
}


def start_stream(
    table_name: str,
    delivery: Delivery,
    folder: str,
    interval: str | None = None,
    grain: str = DEFAULT_GRAIN,
) -> StreamingQuery:
    """Start the stream that maintains ``<folder>/<table_name>``; see ``Sink`` for the options."""
    return STREAMS[table_name](delivery, Sink(delivery.spark, folder, interval, grain))
