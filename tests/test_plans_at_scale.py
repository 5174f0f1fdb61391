"""Test the physical plan properties that jobs need in order to scale to very large datasets."""

import contextlib
import io
import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id, when, xxhash64

from wattline.ingest import gates
from wattline.market import Period
from wattline.operators.lookup import ROWS_PER_SALT, LookupTable
from wattline.registry import get_package_queries
from wattline.sources.delivery import Delivery
from wattline.sources.layout import Layout
from wattline.sources.schemas import LAKE_READINGS, SERIES_CATALOG
from wattline.warehouse.models import BALANCE, MIX, MODELS, STAGED_TABLES, compute_model

FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)
# Matches a window with no partition columns.
UNPARTITIONED_WINDOW = re.compile(r"Window \[.*\n.*Sort .*\n.*Exchange SinglePartition")
ANALYSIS_AND_QUALITY_QUERIES = {
    **get_package_queries("analysis"),
    **get_package_queries("quality"),
}


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return re.sub(r"#\d+L?", "", stdout.getvalue())


def assert_distributed(df: DataFrame) -> None:
    plan = get_query_plan(df)
    assert [node for node in FORBIDDEN_OPERATORS if node in plan] == []
    assert not UNPARTITIONED_WINDOW.search(plan)


@pytest.fixture(scope="module")
def raw(spark, awkward):
    return Delivery(spark, awkward).raw_tables()


@pytest.mark.parametrize(
    "name", [name for name in MODELS if name != "dim_energy_types"]
)
def test_models_avoid_python_udfs_cross_joins_and_global_windows(raw, name):
    assert_distributed(compute_model(name, raw))


@pytest.mark.parametrize("name", ANALYSIS_AND_QUALITY_QUERIES)
def test_queries_avoid_python_udfs_cross_joins_and_global_windows(spark, awkward, name):
    assert_distributed(ANALYSIS_AND_QUALITY_QUERIES[name](spark, awkward))


def test_energy_type_dimension_deduplicates_before_global_window(raw):
    plan = get_query_plan(compute_model("dim_energy_types", raw))
    below_window = plan[UNPARTITIONED_WINDOW.search(plan).end() :]
    assert "HashAggregate(keys=[energy_type, category]" in below_window


def test_balance_scans_each_table_once_with_column_pruning_and_pushdown(raw):
    plan = get_query_plan(compute_model(BALANCE, raw))
    assert re.findall(r"FileScan parquet \[(.*?)\]", plan) == [
        "region_id,timestamp_utc,energy_type,value_mwh,category",
        "region_id,timestamp_utc,grid_load,residual_load",
        "region_id,timestamp_utc,price_eur_mwh",
    ]
    assert "PushedFilters: [IsNotNull(value_mwh)" in plan
    assert "Expand" not in plan


def test_reports_do_not_scan_unused_tables(raw):
    assert (
        get_query_plan(compute_model("rpt_renewable_trend", raw)).count("FileScan") == 1
    )
    assert (
        get_query_plan(compute_model("rpt_residual_load_summary", raw)).count(
            "FileScan"
        )
        == 2
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(raw, without_broadcasts):
    plan = get_query_plan(compute_model(MIX, raw))
    assert plan.count("partial_max") == plan.count("FileScan") == 3
    assert "Broadcast" not in plan


def test_skewed_key_is_salted_when_lookup_is_too_large_to_broadcast(
    spark, without_broadcasts
):
    total_rows = 12 * ROWS_PER_SALT
    key = when(col("id") % 3 == 0, 0).otherwise(1 + col("id") % 999).alias("key")
    df = spark.range(total_rows, numPartitions=8).select(
        key, xxhash64("id").alias("payload")
    )
    joined = LookupTable(spark.range(1_000).toDF("key"), ["key"]).join_to(df, "inner")
    per_task = joined.groupBy(spark_partition_id().alias("task")).agg(
        count_if(col("key") == 0).alias("hot"), F.max("payload")
    )
    hot_key_counts = [task.hot for task in per_task.collect()]
    assert sum(hot_key_counts) == total_rows // 3
    assert max(hot_key_counts) <= total_rows // 6


@pytest.fixture
def whole_filters(spark):
    """Prevent Spark from truncating pushed filters in the query plan."""
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def pushed_filters(df: DataFrame) -> list[str]:
    return re.findall(
        r"PushedFilters: (.*?), ReadSchema: struct<[^>]*timestamp_utc",
        get_query_plan(df),
    )


@pytest.mark.parametrize(
    "name", [name for name, model in MODELS.items() if model.periodic]
)
def test_report_period_is_pushed_down_to_every_scan(raw, name, whole_filters):
    scan_filters = pushed_filters(
        compute_model(name, raw, Period(date(2023, 10, 1), date(2023, 10, 31)))
    )
    assert scan_filters
    for filters in scan_filters:
        assert "GreaterThanOrEqual(timestamp_utc,2023-09-30T22:00" in filters
        assert "LessThan(timestamp_utc,2023-10-31T23:00" in filters


def test_event_window_and_greenest_day_filters_are_pushed_down(
    spark, awkward, raw, whole_filters
):
    event_filters = pushed_filters(
        ANALYSIS_AND_QUALITY_QUERIES["policy_event_impact"](spark, awkward)
    )
    assert ["LessThan(timestamp_utc" in filters for filters in event_filters] == [
        True,
        True,
    ]
    (greenest_day_filters,) = pushed_filters(
        compute_model("rpt_greenest_day_detail", raw)
    )
    assert greenest_day_filters.count("LessThan(timestamp_utc") > 1


def test_mix_mart_shuffles_generation_twice_including_write(raw, without_broadcasts):
    layout = Layout.by_time("berlin_date", "month")
    df = MODELS[MIX].build_arranged(
        *(compute_model(name, raw) for name in STAGED_TABLES), layout
    )
    above_generation, _, scans = get_query_plan(layout.arrange(df)).partition(
        "FileScan"
    )
    assert scans.startswith(" parquet [region_id,timestamp_utc,energy_type")
    assert above_generation.count("Exchange") == 1


def test_quality_gates_scan_lake_once_and_count_duplicates_first(
    spark, awkward, monkeypatch
):
    plans = []
    checkpointed = gates.checkpointed
    read = Delivery(spark, awkward).read

    def capture_plan(df: DataFrame) -> DataFrame:
        plans.append(get_query_plan(df))
        return checkpointed(df)

    monkeypatch.setattr(gates, "checkpointed", capture_plan)
    plans.append(
        get_query_plan(
            gates.apply_quality_gates(read(LAKE_READINGS), read(SERIES_CATALOG))
        )
    )
    assert "".join(plans).count("FileScan parquet [region_id") == 1
    assert "partial_count" in plans[0]
