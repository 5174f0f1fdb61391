"""Tests for recovery from workers killed before task commit. All pages and documents are synthetic."""

import multiprocessing
import os
import signal
from collections.abc import Callable, Iterator
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tests.build import make_df, collect_sorted
from tests.llm.corpus import make_numbered_docs, prose
from wattline.llm.archive_reader import (
    find_packages,
    read_index,
    read_records,
    with_originals,
)
from wattline.llm.archive_writer import write_packages
from wattline.llm.decontamination import drop_contaminated
from wattline.llm.simhash import drop_near_duplicates

TEXTS = [prose(seed % 20, 300) for seed in range(30)]


def kill_worker_on_first_attempt(map_in_arrow: Callable) -> Callable:
    """Wrap ``mapInArrow`` to kill the Python worker at the end of each task's first attempt."""

    def wrapper(df: DataFrame, func: Callable, schema) -> DataFrame:
        def process_then_kill(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                os.kill(os.getpid(), signal.SIGKILL)

        return map_in_arrow(df, process_then_kill, schema)

    return wrapper


def run_with_lost_workers(folder: Path) -> dict[str, list[tuple]]:
    """Run the operators, failing each ``mapInArrow`` task once after it processes its batches."""
    builder = (
        SparkSession.builder.master("local[2,3]")
        .config("spark.sql.shuffle.partitions", "2")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "OFF")
        .config("spark.checkpoint.dir", str(folder / "shared"))
    )
    with builder.getOrCreate() as spark, pytest.MonkeyPatch.context() as patch:
        docs = make_numbered_docs(spark, TEXTS)
        patch.setattr(
            type(docs),
            "mapInArrow",
            kill_worker_on_first_attempt(type(docs).mapInArrow),
        )
        pages = docs.selectExpr(
            "doc_id AS page_id", "'http://a.example/' AS url", "text AS html"
        )
        write_packages(pages, str(folder / "archive"))
        entries = with_originals(
            read_index(find_packages(spark, str(folder / "archive")))
        )
        items = make_df(spark, "item_id bigint, text string", [(1, TEXTS[3])])
        return {
            "archived": collect_sorted(read_records(entries), "page_id", "payload"),
            "kept": collect_sorted(
                drop_contaminated(drop_near_duplicates(docs), items), "doc_id"
            ),
        }


def test_worker_failures_do_not_lose_or_duplicate_rows(tmp_path):
    # Use a subprocess: the shared session doesn't retry tasks, and a process allows one SparkContext.
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        results = pool.submit(run_with_lost_workers, tmp_path).result()
    assert list(tmp_path.glob("archive/_drafts/*.draft"))
    assert results["archived"] == [(n, text.encode()) for n, text in enumerate(TEXTS)]
    assert results["kept"] == [(n,) for n in range(20) if n != 3]
