"""Ranking, top-N selection and deterministic sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, xxhash64

from wattline.functions.columns import ColumnOrName


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in the ``rank`` column.

    Spark applies the limit in each task before the shuffle, so large groups aren't fully shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(col(rank) <= n)


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, rank: str
) -> DataFrame:
    """Add a descending rank per group, with gaps after ties; null values get a null rank.

    Only each group's distinct values are sorted, not its rows, which suits rounded values.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_ties"))
    )
    cumulative_count = F.sum("_ties").over(
        Window.partitionBy(*keys).orderBy(desc(value_col))
    )
    ranks = value_counts.select(
        *keys, value_col, (cumulative_count - col("_ties") + 1).cast("int").alias(rank)
    )
    return df.join(ranks, [*keys, value_col], "left").select(*df.columns, rank)


def deterministic_sample(
    df: DataFrame, keys: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or all rows if there are fewer.

    Rows are selected by the smallest seeded hash of their unique key, so the sample is independent
    of row order and partitioning, and each task emits at most ``size`` rows.
    """
    return df.orderBy(xxhash64(lit(seed), *keys), *keys).limit(size)
