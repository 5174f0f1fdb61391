"""Gaps and islands: group consecutive quarter-hours meeting a condition into runs of any length."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, when

from wattline.functions.columns import holds
from wattline.market import STEP
from wattline.operators.blocks import (
    IS_OWN_BLOCK_COLUMN,
    BLOCK_COLUMN,
    assign_overlapping_blocks,
)

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def _find_runs_per_block(
    df: DataFrame, keys: Sequence[str], time_col: str, condition: Column, value: Column
) -> DataFrame:
    """Find run segments per time block. ``start_utc`` is null if the run began before the block."""
    timestamp = col(time_col)
    block_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(timestamp)
    continues_run = (
        lag(when(condition, timestamp)).over(block_window) == timestamp - STEP
    )
    return (
        assign_overlapping_blocks(df, time_col, look_back=STEP)
        .withColumn("opens_at", when(~holds(continues_run), timestamp))
        .filter(col(IS_OWN_BLOCK_COLUMN) & condition)
        .withColumn(
            "start_utc",
            F.max("opens_at").over(block_window.rowsBetween(*_CUMULATIVE_FRAME)),
        )
        .groupBy(*keys, BLOCK_COLUMN, "start_utc")
        .agg(
            F.max(timestamp).alias("last"),
            count("*").alias("intervals"),
            F.min(value).alias("lowest"),
            F.sum(value).alias("total"),
        )
    )


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], time_col: str, condition: Column, value: Column
) -> DataFrame:
    """Return one row per maximal run of consecutive rows in a series that meet ``condition``.

    Rows in a run are exactly 15 minutes apart; timestamps must be unique within a series.
    Returns the keys, ``start_utc``, the exclusive ``end_utc``, the number of ``intervals``, and
    the minimum (``lowest``) and sum (``total``) of ``value``.

    A segment continuing from an earlier block has its start forward-filled from the segments that
    end their blocks. Only boundary segments, at most two per block, share a per-series partition.
    """
    last_in_block = F.max("last").over(Window.partitionBy(*keys, BLOCK_COLUMN))
    is_interior = col("start_utc").isNotNull() & (col("last") < col("last_of_block"))
    boundary_window = Window.partitionBy(
        *keys, when(is_interior, col(BLOCK_COLUMN))
    ).orderBy("last")
    return (
        _find_runs_per_block(df, keys, time_col, condition, value)
        .withColumn("last_of_block", last_in_block)
        .withColumn(
            "start_utc",
            F.max("start_utc").over(boundary_window.rowsBetween(*_CUMULATIVE_FRAME)),
        )
        .groupBy(*keys, "start_utc")
        .agg(
            (F.max("last") + STEP).alias("end_utc"),
            F.sum("intervals").alias("intervals"),
            F.min("lowest").alias("lowest"),
            F.sum("total").alias("total"),
        )
    )
