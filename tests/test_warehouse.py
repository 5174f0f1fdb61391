from datetime import date
from pathlib import Path

import pytest

from tests.build import (
    add_delivery_file,
    at,
    consumption,
    row_counts_by_file,
    make_df,
    generation,
    price,
    quarter_hour_range,
    collect_sorted,
)
from tests.compare import assert_matches_sql
from wattline.market import Period
from wattline.plans.backfill import backfill
from wattline.plans.daily import append_fetched
from wattline.sources import schemas
from wattline.sources.delivery import Delivery
from wattline.sources.tables import Table
from wattline.warehouse.models import (
    BALANCE,
    DAILY,
    MODELS,
    Warehouse,
    compute_model,
)
from wattline.warehouse.queries import stg_prices
from wattline.warehouse.reports.green_hours import top_greenest_days


def raw_tables(spark, generation_rows=(), consumption_rows=(), price_rows=()):
    table_rows = (generation_rows, consumption_rows, price_rows)
    return {
        name: make_df(spark, name, rows)
        for name, rows in zip(schemas.RAW_TABLES, table_rows, strict=True)
    }


def make_all_green_tables(spark, timestamps):
    generation_rows = [generation(ts, 9.0) for ts in timestamps]
    return raw_tables(
        spark, generation_rows, [consumption(ts, 1.0, -1.0) for ts in timestamps]
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path), grain="day")


def test_balance_merges_repeated_dst_hour_and_keeps_hours_without_load(spark):
    timestamps = quarter_hour_range("2023-10-29 00:00", 16)
    generation_rows = [generation(ts, 10.0) for ts in timestamps]
    generation_rows += [
        generation(timestamps[0], 5.0, "tide", None),
        generation(timestamps[7], 5.0, "tide", "new"),
    ]
    consumption_rows = [
        consumption(timestamps[n], load)
        for n, load in {0: 20.0, 4: 40.0, 8: 0.0}.items()
    ]
    balance = compute_model(
        BALANCE, raw_tables(spark, generation_rows, consumption_rows)
    )
    columns = (
        "total_generation_mwh",
        "energy_types_count",
        "supply_ratio",
        "is_surplus",
    )
    assert collect_sorted(
        balance, "hour_berlin", *columns, "negative_price_blocks"
    ) == [
        (2, 90.0, 2, 3.0, 1, None),
        (3, 40.0, 1, None, 1, None),
        (4, 40.0, 1, None, 0, None),
    ]


def test_daily_summary_assumes_24_hours_on_short_dst_day(spark):
    raw = make_all_green_tables(spark, quarter_hour_range("2023-03-25 23:00", 92))
    summary = collect_sorted(
        compute_model(DAILY, raw),
        "date",
        "surplus_hours",
        "deficit_hours",
        "surplus_pct",
    )
    assert summary == [(date(2023, 3, 26), 23, 1, 95.83)]


def test_top_greenest_days_accepts_period_and_rows_per_hour(spark):
    raw = make_all_green_tables(spark, quarter_hour_range("2030-05-01 08:00", 8))
    balance = compute_model(BALANCE, raw)
    period = Period(date(2030, 1, 1), date(2030, 12, 31))
    assert top_greenest_days(balance).isEmpty()
    top_days = top_greenest_days(balance, period, rows_per_hour=1)
    assert collect_sorted(top_days, "green_sufficient_hours") == [(2.0,)]


def test_model_loads_only_required_raw_tables(spark, tmp_path):
    add_delivery_file(tmp_path, schemas.RAW_PRICES, [price("2024-06-01", 1.0)])
    assert stg_prices(spark, str(tmp_path)).count() == 1


def test_models_are_listed_in_dependency_order():
    available = set(schemas.RAW_TABLES)
    for name, model in MODELS.items():
        assert available.issuperset(model.reads)
        available.add(name)


def test_backfill_restarts_without_data_loss(
    spark, awkward, tmp_path, stop_before_publishing
):
    stop_before_publishing(f"raw/{schemas.RAW_CONSUMPTION}")
    with pytest.raises(InterruptedError):
        backfill(Delivery(spark, awkward), str(tmp_path))
    balance = backfill(Delivery(spark, awkward), str(tmp_path))
    assert_matches_sql(balance, "backfill_chunks_to_balance", awkward)


def test_daily_append_is_idempotent(spark, awkward, tmp_path):
    first = collect_sorted(
        append_fetched(Delivery(spark, awkward), str(tmp_path)), "row_count"
    )
    before = row_counts_by_file(tmp_path / "raw")
    second = append_fetched(Delivery(spark, awkward), str(tmp_path))
    assert collect_sorted(second, "row_count", "appended_rows") == [
        (*count, 0) for count in first
    ]
    assert row_counts_by_file(tmp_path / "raw") == before
