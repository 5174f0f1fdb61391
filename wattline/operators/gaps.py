"""Detect gaps in quarter-hourly time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    when,
)

from wattline.functions.bitsets import BITS, bit_mask, has_bit
from wattline.functions.clock import from_epoch_seconds, grid_offset, period_index
from wattline.market import STEP, STEP_SECONDS
from wattline.operators.blocks import (
    BLOCK_COLUMN,
    PREVIOUS_COLUMN,
    filter_consecutive_pairs,
)

_WORDS_PER_BLOCK = 128


def _set_bit_positions(bits: Column) -> Column:
    """Return set bit positions in ascending order, with a fast path for the usual single bit."""
    positions = F.filter(
        sequence(lit(0), lit(BITS - 1)), lambda pos: has_bit(bits, pos)
    )
    single_position = when(bits < 0, BITS - 1).otherwise(bit_count(bits - 1))
    return when(bit_count(bits) > 1, positions).otherwise(array(single_position))


def _find_contiguous_runs(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Compress each series' timestamps into contiguous runs from ``first`` to ``last``.

    64 consecutive quarter-hours share one bitmap word, which deduplicates timestamps and reduces
    the shuffle to one row per 16 hours. Timestamps off the quarter-hour grid get separate words
    for each phase (grid offset), and runs of different phases can overlap.
    """
    slot = period_index(time_col, STEP)
    bitmaps_df = df.groupBy(
        *keys, floor(slot / BITS).alias("word"), grid_offset(time_col).alias("phase")
    ).agg(bit_or(bit_mask(pmod(slot, BITS))).alias("present"))

    bitmap = col("present")
    boundaries_df = bitmaps_df.withColumns(
        {
            "opens": bitmap.bitwiseAND(bitwise_not(shiftleft(bitmap, 1))),
            "closes": bitmap.bitwiseAND(bitwise_not(shiftrightunsigned(bitmap, 1))),
        }
    )
    runs = arrays_zip(
        _set_bit_positions(col("opens")).alias("first"),
        _set_bit_positions(col("closes")).alias("last"),
    )

    def to_timestamp(position_col: str) -> Column:
        slot_start = (col("word") * BITS + col(position_col)) * STEP_SECONDS
        return (from_epoch_seconds(slot_start) + col("phase")).alias(position_col)

    return boundaries_df.select(*keys, "word", "phase", inline(runs)).select(
        *keys,
        floor(col("word") / _WORDS_PER_BLOCK).alias(BLOCK_COLUMN),
        to_timestamp("first"),
        to_timestamp("last"),
    )


def find_gaps(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Find pairs of consecutive timestamps in a series that are more than one step apart.

    Returns one row per gap with the keys, ``last_before`` and ``first_after``. Duplicate
    timestamps count once.
    """
    running_window = (
        Window.partitionBy(*keys, BLOCK_COLUMN)
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    runs_df = _find_contiguous_runs(
        df.filter(col(time_col).isNotNull()), keys, time_col
    )
    coverage_df = runs_df.select(
        *keys, BLOCK_COLUMN, "first", F.max("last").over(running_window).alias("reach")
    )
    covered_until = col(PREVIOUS_COLUMN)["reach"]
    return filter_consecutive_pairs(
        coverage_df, keys, "first", col("first") - covered_until > STEP
    ).select(
        *keys, covered_until.alias("last_before"), col("first").alias("first_after")
    )
