"""Bitsets of up to 64 members, stored in a single long.

A bitset is a fixed-width aggregate, so it is partially aggregated before the shuffle in the same
hash aggregation as sums and means. ``count_distinct`` would add a shuffle and, with several
distinct columns, multiply the input rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    lit,
    when,
)

from wattline.functions.columns import ColumnOrName, as_column, first_match

BITS = 64


def bit_mask(position: ColumnOrName) -> Column:
    """Return a mask with only the bit at ``position`` (0 to 63) set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), as_column(position).cast("int")
    )


def has_bit(bits: ColumnOrName, position: ColumnOrName) -> Column:
    return bit_get(as_column(bits), as_column(position)) == 1


def count_distinct_small(value: ColumnOrName) -> Column:
    """Count the distinct non-null values in a group. Values must be integers from 0 to 63."""
    return coalesce(bit_count(bit_or(bit_mask(value))), lit(0)).cast("long")


def encode_name(name: ColumnOrName, known_names: Sequence[str]) -> Column:
    """Return the bit mask for the position of ``name`` in ``known_names``; 0 if unknown or null."""
    name = as_column(name)
    return first_match(
        {1 << index: name == value for index, value in enumerate(known_names)}, 0
    )


def decode_names(bits: ColumnOrName, known_names: Sequence[str]) -> Column:
    """Return an array of the known names whose bits are set."""
    members = [
        when(has_bit(bits, lit(index)), name) for index, name in enumerate(known_names)
    ]
    return array_compact(array(*members))
