"""Test streams with out-of-order input, one file per micro-batch, a restart and a batch replay."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import make_edge_case_tables
from tests.build import (
    add_delivery_file,
    generation,
    payload,
    price,
    collect_sorted,
    write_delivery,
)
from tests.compare import assert_matches_sql, assert_same_rows, run_duckdb_sql
from wattline.registry import get_plain_sql
from wattline.sources import schemas
from wattline.sources.delivery import Delivery
from wattline.sources.swaps import StagedWrite
from wattline.streaming.alerts import ALERT_KEY, ALERTS
from wattline.streaming.hourly import HOURLY_TOTALS, compute_hourly_metrics
from wattline.streaming.jobs import start_stream
from wattline.streaming.readings import READINGS, QUARANTINE
from wattline.streaming.sink import Sink
from wattline.warehouse.marts import MIX_COLUMNS
from wattline.warehouse.models import MIX


class SingleFileBatchDelivery(Delivery):
    def stream(self, name: str, max_files_per_batch: int = 1):
        return super().stream(name, max_files_per_batch)


@pytest.fixture
def folder(tmp_path) -> Path:
    return tmp_path / "delivery"


@pytest.fixture
def sink(spark, tmp_path) -> Sink:
    return Sink(spark, f"{tmp_path}/sink")


def run_stream_and_read(table: str, folder: Path, sink: Sink):
    start_stream(
        table, SingleFileBatchDelivery(sink.spark, str(folder)), sink.folder
    ).awaitTermination()
    return sink.table(table).read()


@pytest.fixture
def stream_roughly(folder, sink, monkeypatch):
    """Stream the edge-case rows, failing the first run after a commit to force a batch replay."""
    original_commit = StagedWrite.commit

    def run_with_restart(table: str, *source_tables: str):
        def commit_then_fail(write: StagedWrite, *args) -> None:
            original_commit(write, *args)
            if f"/{table}/" in write.path:
                raise InterruptedError("stopped by the test")

        tables = make_edge_case_tables()
        for name in source_tables:
            random.Random(1).shuffle(tables[name])
        write_delivery(
            folder, **{**tables, **{name: tables[name][0::3] for name in source_tables}}
        )
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(StagedWrite, "commit", commit_then_fail)
            run_stream_and_read(table, folder, sink)
        for name in source_tables:
            add_delivery_file(folder, name, tables[name][1::3])
            add_delivery_file(folder, name, tables[name][2::3])
        return run_stream_and_read(table, folder, sink)

    return run_with_restart


def test_chunk_stream_keeps_latest_fetch(stream_roughly, folder):
    readings = stream_roughly(READINGS, schemas.CHUNK_PAYLOADS)
    assert_matches_sql(readings, "stream_chunk_ingest", folder)


def test_generation_stream_matches_mix_mart(stream_roughly, folder):
    mart = stream_roughly(MIX, schemas.RAW_GENERATION)
    assert_matches_sql(mart.select(*MIX_COLUMNS), "mart_energy_mix", folder)


def test_hourly_stream_aggregates_each_row_exactly_once(stream_roughly, folder):
    totals = stream_roughly(HOURLY_TOTALS, *schemas.RAW_TABLES)
    assert_matches_sql(compute_hourly_metrics(totals), "stream_hourly_balance", folder)


def test_price_stream_emits_each_alert_once(stream_roughly, folder):
    alerts = stream_roughly(ALERTS, schemas.RAW_PRICES)
    expected = run_duckdb_sql(folder, get_plain_sql("stream_price_alerts"))
    assert_same_rows(alerts.select(ALERT_KEY), expected.select(ALERT_KEY))


def test_price_revisions_do_not_retract_or_update_alerts(folder, sink):
    ts = "2024-06-01"
    write_delivery(
        folder, electricity_prices=[price(ts, 301.0), price("2024-06-02", 300.0)]
    )
    run_stream_and_read(ALERTS, folder, sink)
    revisions = [
        price(ts, value, loaded="2026-01-01") for value in (50.0, 999.0, -101.0)
    ]
    add_delivery_file(folder, schemas.RAW_PRICES, revisions)
    alerts = collect_sorted(
        run_stream_and_read(ALERTS, folder, sink), "kind", "price_eur_mwh"
    )
    assert alerts == [("extreme_negative", -101.0), ("spike", 301.0)]


def test_unusable_payloads_and_unknown_filters_are_quarantined(folder, sink):
    day = "2024-06-01"
    payloads = [
        payload(1, "lignite", day, []),
        payload(2, "lignite", day, [(day, 1.0)], status=500),
        payload(3, 9999, day, [(day, 1.0)]),
    ]
    write_delivery(folder, chunk_payloads=payloads)
    assert run_stream_and_read(READINGS, folder, sink).isEmpty()
    quarantined = collect_sorted(sink.table(QUARANTINE).read(), "fetch_id", "reason")
    assert quarantined == [(2, "unusable_payload"), (3, "unknown_filter")]


def test_running_stream_picks_up_new_price_files(spark, folder, sink):
    write_delivery(folder)
    stream = start_stream(MIX, Delivery(spark, str(folder)), sink.folder, "1 second")
    try:
        stream.processAllAvailable()
        add_delivery_file(folder, schemas.RAW_PRICES, [price("2024-06-01", 7.0)])
        add_delivery_file(
            folder, schemas.RAW_GENERATION, [generation("2024-06-01", 2.0)]
        )
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert collect_sorted(sink.table(MIX).read(), "generation_revenue_eur") == [(14.0,)]


def test_streams_share_sink_and_checkpoint_reset_does_not_skip_or_duplicate_rows(
    folder, sink
):
    write_delivery(folder, electricity_prices=[price("2024-06-01", -200.0)])
    run_stream_and_read(HOURLY_TOTALS, folder, sink)
    assert run_stream_and_read(ALERTS, folder, sink).count() == 1

    Path(sink.folder, "_progress").rename(Path(sink.folder, "_lost_progress"))
    add_delivery_file(folder, schemas.RAW_PRICES, [price("2024-06-01 00:15", -100.0)])
    hourly_metrics = compute_hourly_metrics(
        run_stream_and_read(HOURLY_TOTALS, folder, sink)
    )
    assert collect_sorted(
        hourly_metrics, "avg_price_eur_mwh", "negative_price_blocks"
    ) == [(-150.0, 2)]
