from datetime import date, timedelta
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pyarrow.dataset as ds
import pytest
from pyspark.sql.functions import col, lit, raise_error

from tests.build import (
    row_counts_by_file,
    make_df,
    collect_sorted,
    count_rows_written_since,
)
from wattline.operators.latest import latest
from wattline.session import (
    LISTING_TASKS_SETTING,
    new_run_folder,
    run_concurrently,
    get_shared_folder,
)
from wattline.sources import swaps
from wattline.sources.folders import Folder
from wattline.sources.layout import GRAINS, Layout
from wattline.sources.tables import Batch, SchemaChangedError, Table

JANUARY = date(2024, 1, 5)
FEBRUARY = date(2024, 2, 5)
MARCH = date(2024, 3, 5)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, f"{tmp_path}/a table", Layout.by_time("day", "month"))


@pytest.fixture
def rows(spark):
    def build_df(*values):
        return make_df(spark, "day date, value int", values).withColumn(
            "region_id", lit(1)
        )

    return build_df


def stored(table: Table) -> list[tuple]:
    """Return the table's rows, asserting that PyArrow reads the same values from its path."""
    spark_rows = collect_sorted(table.read(), "day", "value")
    arrow_rows = ds.dataset(table.path.removeprefix("file:")).to_table().to_pylist()
    assert sorted(row["value"] for row in arrow_rows) == sorted(
        value for _, value in spark_rows
    )
    return spark_rows


def folder_size_bytes(folder: Path) -> int:
    return sum(path.stat().st_size for path in folder.rglob("*"))


def test_replace_accepts_rows_read_from_same_table(spark, table, rows, tmp_path):
    table.replace(rows((JANUARY, 1), (FEBRUARY, 5)))
    table.replace(
        table.read().filter("value = 1").withColumn("value", col("value") + 1)
    )
    assert stored(table) == [(JANUARY, 2)]
    assert collect_sorted(spark.read.parquet(table.path), "day", "value") == [
        (JANUARY, 2)
    ]
    assert len(list(tmp_path.rglob("*.parquet"))) == 1


def test_files_from_previous_runs_are_archived_not_deleted(
    table, rows, tmp_path, monkeypatch
):
    table.replace(rows((JANUARY, 1)))
    (previous_file,) = row_counts_by_file(table.path)
    monkeypatch.setattr(swaps, "_made_here", set())
    table.replace(rows((JANUARY, 2)))
    assert stored(table) == [(JANUARY, 2)]
    assert len(list(tmp_path.glob(f"a table/_superseded/*/{previous_file}"))) == 1


def test_replace_rejects_folder_with_unmanaged_files(spark, rows, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path)).replace(rows((JANUARY, 1)))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_empty_table_preserves_schema(table, rows):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows())
    assert table.read().dtypes == rows().dtypes
    table.append(rows((JANUARY, 1)))
    assert stored(table) == [(JANUARY, 1)]


def test_upsert_replaces_or_resolves_rows_with_same_key(table, rows):
    other_day = date(2024, 1, 6)
    table.upsert(rows((JANUARY, 1), (other_day, 2)), ["day"])
    table.upsert(rows((JANUARY, 10), (MARCH, 3)), ["day"])
    assert stored(table) == [(JANUARY, 10), (other_day, 2), (MARCH, 3)]
    table.upsert(
        rows((JANUARY, 5), (MARCH, 30)), ["day"], lambda df: latest(df, ["day"], [])
    )
    assert stored(table) == [(JANUARY, 10), (other_day, 2), (MARCH, 30)]


def test_upsert_writes_only_new_rows_and_files_with_changed_rows(table, rows):
    table.replace(
        rows((JANUARY, None), *((date(2024, 2, day), 2) for day in range(1, 21)))
    )
    table.append(rows((date(2024, 2, 21), 3), (date(2024, 2, 22), 3)))
    before = row_counts_by_file(table.path)
    table.upsert(
        rows((JANUARY, None), (FEBRUARY, 2), (date(2024, 2, 22), 4), (MARCH, 5)),
        ["day"],
    )
    written = count_rows_written_since(before, table.path)
    assert written == {"part_month=2024-02-01": 2, "part_month=2024-03-01": 1}


def test_table_size_stays_bounded_over_twenty_batches(table, rows, tmp_path):
    sizes = []
    for batch_id in range(20):
        table.upsert(
            rows((JANUARY, batch_id)), ["day"], batch=Batch("stream", batch_id)
        )
        sizes.append(folder_size_bytes(tmp_path))
    assert stored(table) == [(JANUARY, 19)]
    assert max(sizes) < 1.05 * sizes[1]


@pytest.mark.parametrize("grain", GRAINS)
def test_rewrite_can_clear_partitions_with_no_new_rows(spark, tmp_path, rows, grain):
    table = Table(spark, str(tmp_path), Layout.by_time("day", grain))
    table.replace(rows((JANUARY, 1), (None, 2), (date(2020, 1, 1), 3)))
    table.rewrite(
        table.located(rows((JANUARY, 1), (None, 2))), lambda df: df.limit(0), rows()
    )
    assert stored(table) == [(date(2020, 1, 1), 3)]


@pytest.mark.parametrize("levels", [{}, {"type": "name"}])
def test_upsert_handles_unpartitioned_tables_and_escaped_partition_values(
    spark, tmp_path, levels
):
    table = Table(spark, str(tmp_path), Layout(levels))
    for value in (1, 2):
        table.upsert(
            make_df(spark, "name string, value int", [("a/b: 5% ü+", value)]), ["name"]
        )
    assert collect_sorted(table.read()) == [("a/b: 5% ü+", 2)]


def test_reads_support_partition_pruning(table, rows):
    table.replace(rows((JANUARY, 1), (FEBRUARY, 2), (MARCH, 3)))
    assert collect_sorted(table.read(col("part_month") >= "2024-03-01"), "value") == [
        (3,)
    ]
    assert len(table.located(rows((FEBRUARY, 9))).inputFiles()) == 1


def test_failed_or_interrupted_write_leaves_table_unchanged(
    table, rows, stop_before_publishing
):
    table.replace(rows((JANUARY, 1)))
    failing_col = raise_error("broken task").cast("int")
    with pytest.raises(Exception, match="broken task"):
        table.replace(rows((MARCH, 3)).withColumn("value", failing_col))
    stop_before_publishing("a table")
    with pytest.raises(InterruptedError):
        table.append(rows((JANUARY, 2)))
    assert stored(table) == [(JANUARY, 1)]
    table.append(rows((JANUARY, 2)))
    assert stored(table) == [(JANUARY, 1), (JANUARY, 2)]


@pytest.mark.parametrize("moves", range(1, 7))
def test_next_job_completes_commit_interrupted_after_any_rename(table, rows, moves):
    table.replace(rows((JANUARY, 1), (FEBRUARY, 2)))
    original_move, move_counter = Folder.move, count()

    def move_or_fail(*args) -> None:
        if next(move_counter) == moves:
            raise InterruptedError("stopped by the test")
        original_move(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", move_or_fail)
        table.replace(rows((JANUARY, 10), (MARCH, 30)))
    with pytest.raises(swaps.UnfinishedWriteError):
        table.read()
    assert table.exists()
    assert stored(table) == [(JANUARY, 10), (MARCH, 30)]


def test_fully_replaced_partition_uses_directory_rename(table, rows, monkeypatch):
    other_day = date(2024, 2, 6)
    table.replace(rows((JANUARY, 1), (FEBRUARY, 2)))
    table.append(rows((other_day, 3)))
    original_move, moved_paths = Folder.move, []

    def record_move(folder: Folder, name: str, new_name: str) -> None:
        moved_paths.append(name)
        original_move(folder, name, new_name)

    monkeypatch.setattr(Folder, "move", record_move)
    table.upsert(rows((JANUARY, 10), (FEBRUARY, 20)), ["day"])
    assert stored(table) == [(JANUARY, 10), (FEBRUARY, 20), (other_day, 3)]
    assert [name for name in moved_paths if "/" not in name] == [
        "part_month=2024-01-01",
        "_table.json",
    ]


def test_rewrite_preserves_folders_and_hidden_files_it_did_not_create(
    table, rows, monkeypatch
):
    root = Path(table.path.removeprefix("file:"))
    table.replace(rows((JANUARY, 1), (date(2024, 1, 6), 1)))
    monkeypatch.setattr(
        swaps, "_made_here", {entry for entry in swaps._made_here if "/" not in entry}
    )
    table.append(rows((FEBRUARY, 2)))
    original_inode = (root / "part_month=2024-01-01").stat().st_ino
    (note := root / "part_month=2024-02-01/_note").write_text("mine")
    table.upsert(rows((JANUARY, 10), (FEBRUARY, 20)), ["day"])
    assert stored(table) == [(JANUARY, 10), (date(2024, 1, 6), 1), (FEBRUARY, 20)]
    assert (root / "part_month=2024-01-01").stat().st_ino == original_inode
    assert note.read_text() == "mine"


@pytest.mark.parametrize("chosen", [None, 5])
def test_partition_discovery_task_count_is_bounded(spark, rows, tmp_path, chosen):
    daily_df = rows(*((JANUARY + timedelta(offset), offset) for offset in range(60)))
    Table(spark, str(tmp_path), Layout.by_day("day", [])).overwrite(daily_df)
    session = spark.newSession()
    context = spark.sparkContext
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", 32)
    if chosen:
        session.conf.set(LISTING_TASKS_SETTING, chosen)
    context.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    files = Table(session, str(tmp_path)).read().inputFiles()
    context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup(str(tmp_path))
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert len(files) == 60
    assert tracker.getStageInfo(stage_id).numTasks <= (
        chosen or max(32, context.defaultParallelism)
    )


def test_append_rejects_schema_mismatch(table, rows):
    table.replace(rows((JANUARY, 1)))
    with pytest.raises(SchemaChangedError):
        table.append(rows((MARCH, 3)).withColumn("value", lit("text")))


def test_upsert_preserves_partition_layout_and_replace_changes_it(spark, table, rows):
    table.replace(rows((JANUARY, 1)))
    daily_table = Table(spark, table.path, Layout.by_time("day", "day"))
    daily_table.upsert(rows((JANUARY, 2)), ["day"])
    assert count_rows_written_since({}, table.path) == {"part_month=2024-01-01": 1}
    daily_table.replace(table.read())
    assert count_rows_written_since({}, table.path) == {"part_day=2024-01-05": 1}
    assert stored(table) == [(JANUARY, 2)]


def test_last_batch_id_per_stream_persists_across_appends_and_compaction(table, rows):
    assert not table.has_batch(Batch("first", 0))
    table.append(rows((JANUARY, 1)), Batch("first", 0))
    table.append(rows((JANUARY, 2)))
    table.compact()
    assert list(row_counts_by_file(table.path).values()) == [2]
    assert table.has_batch(Batch("first", 0))
    assert not table.has_batch(Batch("first", 1))
    assert not table.has_batch(Batch("second", 0))


def test_version_cannot_be_published_twice(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("version", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("version", "second")
    assert folder.read_text("version") == "first"


def test_run_folders_are_unique_and_under_checkpoint_dir(spark):
    assert new_run_folder(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
    assert new_run_folder(spark) != new_run_folder(spark)


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(1).count]) == [
        3,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])
