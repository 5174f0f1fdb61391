"""Exact quantiles per group, without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, exists, floor, log2, signum, when

_BINS_PER_DOUBLING = 16


def _bin(value_col: str) -> Column:
    """Return a log-scale bin index, non-decreasing in the value. Bins are about 4 percent wide."""
    return floor(signum(value_col) * log2(1 + F.abs(value_col)) * _BINS_PER_DOUBLING)


def exact_quantiles(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group that has non-null values, with one column per named quantile.

    ``value_counts`` holds the frequency of each distinct value per group and is scanned twice.
    Quantile ``q`` is linearly interpolated at position ``q * (n - 1)`` of the sorted values. A
    histogram locates the bins containing the target positions, and only those bins are sorted.
    """

    def count_before(partition_cols: Sequence[str], order_col: str) -> Column:
        return F.sum(count_col).over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col(count_col)

    def contains_position(position: Column) -> Column:
        return (col("_before") <= position) & (
            position < col("_before") + col(count_col)
        )

    def interpolate(position: Column) -> Column:
        low = F.max(when(contains_position(floor(position)), col(value_col)))
        high = F.max(when(contains_position(ceil(position)), col(value_col)))
        return low + (high - low) * F.max(position - floor(position))

    positions = {name: q * (col("_total") - 1) for name, q in quantiles.items()}
    bounding_positions = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (floor, ceil)
    ]
    binned = value_counts.filter(col(value_col).isNotNull()).withColumn(
        "_bin", _bin(value_col)
    )
    target_bins = (
        binned.groupBy(*keys, "_bin")
        .agg(F.sum(count_col).alias(count_col))
        .withColumn("_before", count_before(keys, "_bin"))
        .withColumn("_total", F.sum(count_col).over(Window.partitionBy(*keys)))
        .filter(exists(array(*bounding_positions), contains_position))
        .drop(count_col)
    )
    return (
        binned.join(target_bins, [*keys, "_bin"])
        .withColumn(
            "_before", col("_before") + count_before([*keys, "_bin"], value_col)
        )
        .groupBy(*keys)
        .agg(
            *(interpolate(position).alias(name) for name, position in positions.items())
        )
    )
