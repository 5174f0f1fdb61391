import os
import random
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import make_edge_case_tables
from tests.build import add_delivery_file, write_delivery
from wattline.operators.lookup import BROADCAST_LIMIT_SETTING
from wattline.sources.folders import Folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in neither UTC nor the market time zone, to expose time zone dependence."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample deliveries sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with the sample deliveries", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def without_broadcasts(spark):
    """Disable size-based broadcast joins for the duration of the test."""
    config_keys = (BROADCAST_LIMIT_SETTING, "spark.sql.autoBroadcastJoinThreshold")
    for key in config_keys:
        spark.conf.set(key, "-1")
    yield
    for key in config_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return the edge-case delivery path, with each table's rows shuffled across three files."""
    folder = tmp_path_factory.mktemp("awkward")
    write_delivery(folder)
    for table_name, rows in make_edge_case_tables().items():
        random.Random(0).shuffle(rows)
        for part in range(3):
            add_delivery_file(folder, table_name, rows[part::3])
    return str(folder)


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a function that, given a table's path suffix, fails its next write before commit."""
    original_publish = Folder.publish_text
    suffixes_to_fail = []

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        if suffixes_to_fail and folder.path.endswith(suffixes_to_fail[0]):
            suffixes_to_fail.clear()
            raise InterruptedError("stopped by the test")
        original_publish(folder, name, text)

    monkeypatch.setattr(Folder, "publish_text", publish_or_fail)
    return suffixes_to_fail.append
