"""Spark session setup and the shared directory for intermediate results."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_MIN_LISTING_TASKS = 32
_Result = TypeVar("_Result")
_folder_lock = threading.Lock()


def build_session(app_name: str = "wattline") -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to ``spark-submit``.

    No job depends on the session's time zone or on ANSI mode.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        # Recording a call site for every column expression doubles the time to build a plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave the setting out; it gets a temporary
    folder that lasts as long as the process. Either way it is also the checkpoint directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder all executors share"
                )
            sc.setCheckpointDir(configured_dir or _create_temp_folder())
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _create_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="wattline-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique path for this run under the shared directory."""
    return f"{get_shared_folder(spark)}/wattline-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint(eager=True)


def configure_listing_parallelism(spark: SparkSession) -> None:
    """Set file listing parallelism to about one task per core, unless already configured.

    By default every path gets its own task, which takes far longer to start than to run.
    """
    if spark.conf.get(LISTING_TASKS_SETTING, None) is None:
        num_tasks = max(_MIN_LISTING_TASKS, spark.sparkContext.defaultParallelism)
        spark.conf.set(LISTING_TASKS_SETTING, num_tasks)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], _Result]], max_workers: int = 8
) -> list[_Result]:
    """Run independent jobs concurrently so that straggler tasks don't leave the cluster idle.

    The jobs inherit the caller's job group and can be cancelled with it. If one fails, its error
    is raised after the others have finished.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
