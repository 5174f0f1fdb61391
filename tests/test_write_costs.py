"""Test the shuffle counts, checkpoint sizes and output file counts of jobs that write tables."""

from datetime import timedelta

import pytest

from tests.build import (
    add_delivery_file,
    at,
    consumption,
    row_counts_by_file,
    make_df,
    generation,
    index,
    payload,
    price,
    quarter_hour_range,
    reading,
    collect_sorted,
    write_delivery,
)
from tests.compare import assert_matches_sql
from tests.test_plans_at_scale import get_query_plan
from wattline.ingest.load import RawZone, load_years
from wattline.operators import latest
from wattline.plans.backfill import backfill
from wattline.plans.daily import append_fetched
from wattline.quality.declared import run_declared_tests
from wattline.session import checkpointed
from wattline.sources import tables
from wattline.sources.delivery import Delivery
from wattline.sources.layout import Layout
from wattline.sources.schemas import (
    LAKE_READINGS,
    RAW_GENERATION,
    RAW_PRICES,
    SERIES_CATALOG,
)
from wattline.streaming.queries import stream_energy_mix_upsert
from wattline.warehouse.current import (
    GENERATION_KEY,
    GENERATION_PRECEDENCE,
    deduplicate_skewed_days,
)
from wattline.warehouse.models import (
    MIX,
    STAGED_GENERATION,
    STAGED_TABLES,
    Warehouse,
    compute_model,
)


@pytest.fixture
def crowded_from_four_rows(monkeypatch):
    monkeypatch.setattr(latest, "CROWDED_ROWS", 3)


def test_only_skewed_days_are_deduplicated_before_shuffle(
    spark, crowded_from_four_rows
):
    skewed_rows = [generation("2024-06-01", float(value)) for value in range(10)]
    unskewed_rows = [
        generation("2024-06-01", value, region=2) for value in (20.0, 21.0)
    ]
    raw_tables = {
        RAW_GENERATION: make_df(spark, RAW_GENERATION, skewed_rows + unskewed_rows)
    }
    result_df = deduplicate_skewed_days(
        compute_model(STAGED_GENERATION, raw_tables),
        GENERATION_KEY,
        GENERATION_PRECEDENCE,
    )
    assert collect_sorted(result_df, "generation_mwh") == [(9.0,), (20.0,), (21.0,)]


def test_skew_handling_preserves_mart_results(
    spark, awkward, tmp_path, crowded_from_four_rows
):
    mart_df = Warehouse(spark, str(tmp_path)).rebuild(
        MIX, Delivery(spark, awkward).raw_tables()
    )
    assert_matches_sql(mart_df, MIX, awkward)


def test_duplicate_keys_are_counted_exactly_without_shuffling_on_full_key(
    spark, tmp_path
):
    duplicates = ["2024-06-01 00:15", "2024-06-01 00:15:00.5", "1969-12-31 23:45"]
    timestamps = [
        *quarter_hour_range("2024-06-01", 30),
        "2024-06-01 00:31",
        *duplicates * 3,
    ]
    folder = write_delivery(
        tmp_path, electricity_generation=[generation(ts, 1.0) for ts in timestamps]
    )
    unique_check_df = run_declared_tests(Delivery(spark, folder).raw_tables()).filter(
        "test_name = 'unique'"
    )
    assert (
        "hashpartitioning(region_id, timestamp_utc, energy_type"
        not in get_query_plan(unique_check_df)
    )
    assert collect_sorted(unique_check_df, "failures") == [(3,)]


def file_row_counts_by_partition(folder) -> list[tuple[str, int]]:
    return sorted(
        (path.rpartition("/")[0], count)
        for path, count in row_counts_by_file(folder).items()
    )


def load_and_list_files(
    spark, folder, dataset: str, series: str
) -> list[tuple[str, int]]:
    """Load one reading for each of 40 regions and return each raw file's partition and row count."""
    readings = [
        reading(series, "2024-06-01", 1.0, region=region) for region in range(40)
    ]
    read_table = Delivery(
        spark, write_delivery(folder / "in", lake_readings=readings)
    ).read
    load_years(
        read_table(LAKE_READINGS),
        read_table(SERIES_CATALOG),
        RawZone(spark, f"{folder}/raw"),
        dataset,
    )
    return file_row_counts_by_partition(folder / "raw")


def test_generation_load_writes_one_file_per_day_across_regions(spark, tmp_path):
    files = load_and_list_files(spark, tmp_path, "generation", "lignite")
    assert files == [("electricity_generation/part_day=2024-06-01", 40)]


def test_consumption_load_writes_one_file_per_day_across_regions(spark, tmp_path):
    files = load_and_list_files(spark, tmp_path, "consumption", "grid_load")
    assert files == [("grid_consumption/part_day=2024-06-01", 40)]


def test_price_load_writes_one_file_per_day_across_regions(spark, tmp_path):
    files = load_and_list_files(spark, tmp_path, "price", "day_ahead")
    assert files == [("electricity_prices/part_day=2024-06-01", 40)]


@pytest.fixture
def with_small_tasks(spark):
    """Return a session with tiny AQE partitions, so small writes use many tasks like a large table."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return session


def test_large_table_writes_one_file_per_small_partition(with_small_tasks, tmp_path):
    with_small_tasks.conf.set("spark.sql.shuffle.partitions", 2)
    folder = write_delivery(tmp_path / "in")
    start = at("2024-06-01")
    for region in range(3):
        rows = [
            price(ts, 1.0, region=region)
            for ts in quarter_hour_range("2024-06-01", 30 * 96)
        ]
        add_delivery_file(tmp_path / "in", RAW_PRICES, rows)
    raw_zone = RawZone(with_small_tasks, f"{tmp_path}/raw")
    raw_zone.start_from(Delivery(with_small_tasks, folder), RAW_PRICES)
    partitions = (
        f"{RAW_PRICES}/part_day={start.date() + timedelta(offset)}"
        for offset in range(30)
    )
    assert file_row_counts_by_partition(tmp_path / "raw") == [
        (partition, 3 * 96) for partition in partitions
    ]


@pytest.fixture
def fetched_by_forty_regions(spark, tmp_path) -> Delivery:
    day = "2024-06-01"
    folder = write_delivery(
        tmp_path / "in",
        chunk_indexes=[index(i, "lignite", [day], region=i) for i in range(40)],
        chunk_payloads=[
            payload(i, "lignite", day, [(day, 1.0)], region=i) for i in range(40)
        ],
    )
    return Delivery(spark, folder)


def test_append_writes_one_file_per_day(fetched_by_forty_regions, tmp_path):
    append_fetched(fetched_by_forty_regions, str(tmp_path))
    assert file_row_counts_by_partition(tmp_path / "raw") == [
        ("electricity_generation/part_day=2024-06-01", 40)
    ]


def test_append_checkpoints_only_new_rows_and_shuffles_each_side_once(
    spark, tmp_path, monkeypatch
):
    day = "2024-06-01"
    timestamps = quarter_hour_range("2024-06-01", 50)
    folder = write_delivery(
        tmp_path / "in",
        chunk_indexes=[index(1, "lignite", [day])],
        chunk_payloads=[payload(1, "lignite", day, [(ts, 2.0) for ts in timestamps])],
        electricity_generation=[
            generation(ts, 1.0, "lignite") for ts in timestamps[:47]
        ],
    )
    session = spark.newSession()
    df_class = type(spark.range(0))
    checkpoints = []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df, eager):
        plan = df._jdf.queryExecution().executedPlan().toString()
        checkpointed_df = original_checkpoint(df, eager)
        checkpoints.append((checkpointed_df.count(), plan))
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    daily_df = append_fetched(Delivery(session, folder), str(tmp_path))
    assert collect_sorted(daily_df, "row_count", "appended_rows", "value_sum") == [
        (50, 3, 53.0)
    ]
    max_checkpoint_rows, plan = max(checkpoints)
    assert max_checkpoint_rows == 3
    assert plan.count("Exchange hashpartitioning(region_id") == 2


def test_backfill_writes_one_raw_file_per_day(fetched_by_forty_regions, tmp_path):
    assert backfill(fetched_by_forty_regions, str(tmp_path)).count() == 40
    assert file_row_counts_by_partition(tmp_path / "raw") == [
        ("electricity_generation/part_day=2024-06-01", 40)
    ]


def test_backfill_writes_one_lake_file_per_month_across_regions(
    spark, fetched_by_forty_regions, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert (
        backfill(
            Delivery(session, fetched_by_forty_regions.folder), str(tmp_path)
        ).count()
        == 40
    )
    assert file_row_counts_by_partition(tmp_path / "lake/generation") == [
        ("type=lignite/year=2024", 40)
    ]


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the query plan of every table write."""
    plans, original_arrange = [], Layout.arrange

    def arrange_spy(layout, df):
        arranged_df = original_arrange(layout, df)
        plans.append(get_query_plan(arranged_df))
        return arranged_df

    monkeypatch.setattr(Layout, "arrange", arrange_spy)
    return plans


def test_stream_backlog_is_shuffled_once(spark, tmp_path, written_plans):
    folder = write_delivery(
        tmp_path,
        electricity_generation=[
            generation("2024-06-01", value) for value in (1.0, 2.0)
        ],
        grid_consumption=[consumption("2024-06-01", 8.0)],
        electricity_prices=[price("2024-06-01", 5.0)],
    )
    mart_df = stream_energy_mix_upsert(spark, folder)
    assert collect_sorted(
        mart_df, "generation_share_pct", "generation_revenue_eur"
    ) == [(0.25, 10.0)]
    assert [plan.count("Exchange") for plan in written_plans] == [1]


def test_daily_mix_shuffles_each_table_once(spark, awkward, without_broadcasts):
    plan = get_query_plan(
        compute_model("rpt_energy_mix_daily", Delivery(spark, awkward).raw_tables())
    )
    assert plan.count("Exchange") == plan.count("FileScan") == 3


def test_skew_handling_preserves_daily_mix_results(
    spark, awkward, crowded_from_four_rows
):
    daily_df = compute_model(
        "rpt_energy_mix_daily", Delivery(spark, awkward).raw_tables()
    )
    assert_matches_sql(daily_df, "rpt_energy_mix_daily", awkward)


@pytest.mark.parametrize("name", STAGED_TABLES)
def test_staging_derives_local_time_after_shuffle(
    spark, awkward, tmp_path, written_plans, name
):
    Warehouse(spark, str(tmp_path)).rebuild(name, Delivery(spark, awkward).raw_tables())
    after_shuffle, before_shuffle = written_plans[-1].split("Exchange")
    assert "berlin_time" in after_shuffle and "berlin_time" not in before_shuffle
