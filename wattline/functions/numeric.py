"""Ratio and rounding helpers that follow the reporting conventions."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit, signum, try_divide, when

from wattline.functions.columns import ColumnOrName, as_column

_HALF_TOLERANCE = 1e-9


def round_half_up(value: ColumnOrName, digits: int = 2) -> Column:
    """Round to ``digits`` decimal places, with ties rounded away from zero.

    Values within 1e-9 of a midpoint are treated as ties, so floating-point summation order
    can't change the last digit.
    """
    value = as_column(value)
    return F.round(value + signum(value) * _HALF_TOLERANCE, digits)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is null or zero."""
    return try_divide(100.0 * as_column(numerator), as_column(denominator))


def rounded_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return round_half_up(percent(numerator, denominator))


def percent_change(before: ColumnOrName, after: ColumnOrName) -> Column:
    """Return the change as a percentage of ``|before|``, so an increase is always positive."""
    return percent(as_column(after) - as_column(before), F.abs(before))


def or_zero(value: ColumnOrName) -> Column:
    return coalesce(as_column(value), lit(0))


def row_sum(*values: ColumnOrName) -> Column:
    """Sum columns row-wise from left to right, returning null if any input is null."""
    return reduce(add, map(as_column, values))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over rows matching the condition, returning 0 if there are no values."""
    return or_zero(F.sum(when(condition, as_column(value))))


def avg_where(condition: Column, value: ColumnOrName) -> Column:
    """Average ``value`` over rows matching the condition, returning null if there are no values."""
    return avg(when(condition, as_column(value)))
