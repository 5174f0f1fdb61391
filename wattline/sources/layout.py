"""Partitioning, file grouping and sort order for stored tables of any size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, expr, lit, nvl

GRAINS = ("year", "month", "day")
DEFAULT_GRAIN = "month"
REGION_BUCKET = "pmod(xxhash64(region_id), 16)"

# Spark's partition directory value for nulls.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_MIN_DAY_PARTITIONS = 2_000
_AQE_COALESCE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)


def _get_day_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial partition count for a shuffle by day, kept high if AQE can coalesce.

    Each split of a shuffle partition writes one file per day it contains, so a partition should
    cover few days.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    coalesce_enabled = all(
        spark.conf.get(setting).lower() == "true" for setting in _AQE_COALESCE_SETTINGS
    )
    return (
        max(num_partitions, _MIN_DAY_PARTITIONS) if coalesce_enabled else num_partitions
    )


@dataclass(frozen=True)
class Layout:
    """A table's physical layout, defined by SQL expressions on its columns.

    ``levels`` maps partition columns to their expressions. Within a partition, rows with the same
    ``file_by`` values are written together, and files are sorted by ``cluster_by``.
    """

    levels: Mapping[str, str] = field(default_factory=dict)
    cluster_by: Sequence[str] = ()
    file_by: Sequence[str] = ()

    @classmethod
    def by_time(cls, column: str, grain: str, then_by: Sequence[str] = ()) -> "Layout":
        """Partition by a column's year, month or day, sort by it, and bucket files by region."""
        date_expr = f"cast({column} as date)"
        partition_expr = {
            "year": f"year({date_expr})",
            "month": f"trunc({date_expr}, 'month')",
            "day": date_expr,
        }[grain]
        return cls(
            {f"part_{grain}": partition_expr}, [column, *then_by], [REGION_BUCKET]
        )

    @classmethod
    def by_day(cls, column: str, cluster_by: Sequence[str]) -> "Layout":
        """Partition by a timestamp column's date, using as few files as each day's size allows."""
        return cls({"part_day": f"cast({column} as date)"}, cluster_by)

    def with_levels(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: expr(sql) for name, sql in self.levels.items()})

    def file_group(self) -> Column:
        """Return a hash shared by rows to be written together. Apply ``with_levels`` first."""
        return F.hash(*self.levels, *map(expr, self.file_by))

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the partition columns, then rebalance and sort the rows to avoid small files.

        Input that already has partition columns is assumed ready to write and returned unchanged.
        """
        if self.levels.keys() & set(df.columns):
            return df
        if self.levels:
            keyed_df = self.with_levels(df).withColumn("_together", self.file_group())
            is_by_day = "part_day" in self.levels and not self.file_by
            hint_args = (
                [_get_day_shuffle_partitions(df.sparkSession)] if is_by_day else []
            )
            # Unlike a repartition, a rebalance splits a large partition over many tasks.
            df = keyed_df.hint("rebalance", *hint_args, "_together").drop("_together")
        if self.cluster_by:
            df = df.sortWithinPartitions(*self.levels, *map(expr, self.cluster_by))
        return df

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the unescaped paths of the partitions that the rows of ``df`` belong to."""
        path_segments = (
            concat(
                lit(f"{name}="),
                nvl(col(name).cast("string"), lit(_NULL_PARTITION_VALUE)),
            )
            for name in self.levels
        )
        partitions_df = self.with_levels(df).select(*self.levels).distinct()
        return {
            path
            for (path,) in partitions_df.select(
                concat_ws("/", *path_segments)
            ).collect()
        }
