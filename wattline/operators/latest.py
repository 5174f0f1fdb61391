"""Deduplication and change detection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, xxhash64

CROWDED_ROWS = 500_000


def latest(
    rows: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``precedence``; nulls rank lowest.

    The remaining columns break ties, so the result never depends on row order. Using an
    aggregate instead of a window lets each task deduplicate map-side before the shuffle.
    Select only the columns you need first, since all of them are shuffled.
    """
    other_cols = [
        name for name in rows.columns if name not in keys and name not in precedence
    ]
    deduplicated = rows.groupBy(*keys).agg(
        F.max(struct(*precedence, *other_cols)).alias("_winner")
    )
    return deduplicated.select(
        *(name if name in keys else f"_winner.{name}" for name in rows.columns)
    )


def deduplicate_skewed_groups(
    rows: DataFrame, keys: Sequence[str], precedence: Sequence[str], group_id: Column
) -> DataFrame:
    """Apply ``latest`` to groups with more than ``CROWDED_ROWS`` rows; leave the rest unchanged.

    ``group_id`` is a non-null number derived from the keys. Counting by it is far cheaper than
    deduplicating every key, and the driver collects at most one ID per ``CROWDED_ROWS`` rows.
    """
    skewed_counts = rows.groupBy(group_id).count().filter(col("count") > CROWDED_ROWS)
    skewed_ids = [skewed_id for skewed_id, _ in skewed_counts.collect()]
    if not skewed_ids:
        return rows
    is_skewed = group_id.isin(skewed_ids)
    return rows.filter(~is_skewed).union(
        latest(rows.filter(is_skewed), keys, precedence)
    )


def anti_join(rows: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``existing``.

    Spark can't split a skewed key on the right side of an anti join, so that side is deduplicated.
    """
    unmatched = rows.join(existing.select(*keys).distinct(), list(keys), "left_anti")
    return unmatched.select(*rows.columns)


def find_changed_groups(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return keys whose rows, including duplicates, differ between tables with the same columns.

    Two groups are considered equal if the sums of their 64-bit row hashes match.
    """
    row_hash = xxhash64(*new.columns, *map(isnull, new.columns)).cast("decimal(20, 0)")
    signed_hashes = new.select(*keys, row_hash.alias("_weight")).union(
        old.select(*keys, -row_hash)
    )
    checksum_diffs = signed_hashes.groupBy(*keys).agg(
        F.sum("_weight").alias("_balance")
    )
    return checksum_diffs.filter(col("_balance") != 0).select(*keys)
