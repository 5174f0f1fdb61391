"""Broadcast and salted joins for lookup tables that are usually small but may grow."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)

from wattline.functions.columns import ColumnOrName
from wattline.session import checkpointed

BROADCAST_LIMIT_SETTING = "spark.wattline.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
ROWS_PER_SALT = 100_000
_MAX_SALTS = 20_000
_MAX_HOT_KEYS = 100_000


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the JSON-serialized size is within ``spark.wattline.broadcastLimitBytes``."""
    limit_bytes = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
    )
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= int(limit_bytes)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise let Spark pick the strategy."""
    return broadcast(df) if fits_broadcast(df) else df


class LookupTable:
    """A lookup table with one row per key, such as a region or file, for joins to large tables.

    It is checkpointed and measured once. Within the broadcast limit, it is broadcast to avoid
    shuffling the large table. Otherwise it falls back to a shuffle join with salted hot keys.
    """

    def __init__(self, entries: DataFrame, keys: Sequence[str]) -> None:
        self.entries = checkpointed(entries)
        self._keys = list(keys)
        self._is_small = fits_broadcast(self.entries)

    def join_to(
        self,
        df: DataFrame,
        how: str = "left",
        columns: Sequence[ColumnOrName] | None = None,
    ) -> DataFrame:
        """Left, semi or inner join ``df`` to the lookup, optionally projected to ``columns``."""
        lookup_df = (
            self.entries
            if columns is None
            else self.entries.select(*self._keys, *columns)
        )
        if self._is_small:
            return df.join(broadcast(lookup_df), self._keys, how)
        return salted_join(df, lookup_df, self._keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a left, semi or inner join, salting the hot keys of ``df`` to spread them across tasks.

    A key-only scan finds the hot keys. Their number is capped so the list can be broadcast, and
    all other keys join unsalted. The salt comes from the input partition ID, which spreads even
    exact duplicates and is stable across task retries.
    """
    keys = list(keys)
    num_salts = least(ceil(col("count") / ROWS_PER_SALT), lit(_MAX_SALTS))
    hot_keys = checkpointed(
        df.groupBy(keys)
        .count()
        .filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
        .select(*keys, num_salts.alias("_salts"))
    )

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = input_df.join(broadcast(hot_keys), keys, "left").fillna(
            1, "_salts"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_salts")

    salted_df = with_salt(df, spark_partition_id() % col("_salts"))
    salted_lookup_df = with_salt(
        lookup_df, explode(sequence(lit(0), col("_salts") - 1))
    )
    return salted_df.join(salted_lookup_df, [*keys, "_salt"], how).drop("_salt")
