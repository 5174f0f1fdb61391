"""DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline, lit

from wattline.operators.lookup import broadcast_if_small
from wattline.session import checkpointed


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Embed a few rows in the query plan, avoiding the Python worker ``createDataFrame`` starts."""
    parsed = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def keep_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` is in ``ids``, using a null-safe semi join."""
    return _filter_by_id(docs, ids, "left_semi")


def exclude_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``ids``, using a null-safe anti join."""
    return _filter_by_id(docs, ids, "left_anti")


def _filter_by_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Filter by joining on ``doc_id``. Texts are shuffled only if ``ids`` is too big to broadcast."""
    distinct_ids = checkpointed(ids.select(col("doc_id").alias("listed_id")).distinct())
    join_condition = docs["doc_id"].eqNullSafe(distinct_ids["listed_id"])
    return docs.join(broadcast_if_small(distinct_ids), join_condition, how)
