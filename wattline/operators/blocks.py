"""Access adjacent rows of a long series without sorting the whole series in one task.

A window over a whole series would put a skewed region or file on a single core. These operators
partition each series into blocks, process each block, and handle the block boundaries.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lag,
    lead,
    sequence,
    struct,
    when,
)

from wattline.functions.clock import epoch_seconds, grid_offset, period_index
from wattline.market import STEP

BLOCK_COLUMN = "_block"
IS_OWN_BLOCK_COLUMN = "_at_home"
PREVIOUS_COLUMN = "previous"


def assign_overlapping_blocks(
    df: DataFrame,
    time_col: str,
    look_back: timedelta = timedelta(0),
    look_ahead: timedelta = timedelta(0),
    length: timedelta = timedelta(days=7),
) -> DataFrame:
    """Assign time block IDs in ``BLOCK_COLUMN``, replicating boundary rows to adjacent blocks.

    For each of its own rows, a block contains all rows from ``look_back`` before it to
    ``look_ahead`` after it. Partition a window by ``BLOCK_COLUMN``, then filter on
    ``IS_OWN_BLOCK_COLUMN`` to drop the replicated rows.
    """
    seconds = epoch_seconds(time_col)

    def get_block_id(offset: timedelta) -> Column:
        return floor((seconds + offset.total_seconds()) / length.total_seconds())

    block_ranges_df = df.withColumns(
        {
            "_own": get_block_id(timedelta(0)),
            "_from": get_block_id(-look_ahead),
            "_to": get_block_id(look_back),
        }
    )
    return (
        block_ranges_df.withColumn(BLOCK_COLUMN, explode(sequence("_from", "_to")))
        .withColumn(IS_OWN_BLOCK_COLUMN, col(BLOCK_COLUMN) == col("_own"))
        .drop("_own", "_from", "_to")
    )


def with_neighbours(
    df: DataFrame, keys: Sequence[str], time_col: str, value: Column
) -> DataFrame:
    """Add the series' values exactly a quarter-hour ``before`` and ``after``, or null if missing.

    Timestamps must be unique within a series.
    """
    window = Window.partitionBy(*keys, BLOCK_COLUMN, "_phase").orderBy("_step")

    def get_neighbour(offset: int) -> Column:
        is_adjacent = lead("_step", offset).over(window) == col("_step") + offset
        return when(is_adjacent, lead(value, offset).over(window))

    indexed_df = df.withColumns(
        {"_step": period_index(time_col, STEP), "_phase": grid_offset(time_col)}
    )
    return (
        assign_overlapping_blocks(indexed_df, time_col, look_back=STEP, look_ahead=STEP)
        .withColumns({"before": get_neighbour(-1), "after": get_neighbour(1)})
        .filter(IS_OWN_BLOCK_COLUMN)
        .select(*df.columns, "before", "after")
    )


def filter_consecutive_pairs(
    df: DataFrame, keys: Sequence[str], order_col: str, condition: Column
) -> DataFrame:
    """Pair each row with its predecessor, however far back, and filter on ``condition``.

    ``df`` must have a ``BLOCK_COLUMN`` that is non-decreasing in ``order_col``. The predecessor's
    columns are in the ``PREVIOUS_COLUMN`` struct; a series' first row has none and is never
    returned. Only the first and last row of each block go to a shared partition per series.
    """
    row_struct = struct(
        *(name for name in df.columns if name not in (*keys, BLOCK_COLUMN))
    )
    block_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(order_col)
    paired_df = df.withColumns(
        {
            PREVIOUS_COLUMN: lag(row_struct).over(block_window),
            "_is_last": lead(order_col).over(block_window).isNull(),
        }
    )
    is_boundary = col(PREVIOUS_COLUMN).isNull() | col("_is_last")
    boundary_window = Window.partitionBy(
        *keys, when(~is_boundary, col(BLOCK_COLUMN))
    ).orderBy(order_col)
    return (
        paired_df.filter(is_boundary | condition)
        .withColumn(
            PREVIOUS_COLUMN,
            coalesce(PREVIOUS_COLUMN, lag(row_struct).over(boundary_window)),
        )
        .filter(col(PREVIOUS_COLUMN).isNotNull() & condition)
        .drop(BLOCK_COLUMN, "_is_last")
    )
