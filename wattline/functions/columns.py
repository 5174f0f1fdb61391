"""Helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def holds(condition: Column) -> Column:
    """Return the condition with nulls coalesced to false."""
    return coalesce(condition, lit(False))


def first_match(cases: Mapping[object, Column], default: object) -> Column:
    """Return the first label whose condition is true, or ``default``. Null counts as false."""
    (label, condition), *remaining_cases = cases.items()
    result = when(condition, label)
    for label, condition in remaining_cases:
        result = result.when(condition, label)
    return result.otherwise(default)


def bucketize(
    value: ColumnOrName, upper_bounds: Mapping[str, float], default: str
) -> Column:
    """Return the first label whose bound exceeds the value; ``default`` if unmatched or null."""
    value = as_column(value)
    return first_match(
        {label: value < bound for label, bound in upper_bounds.items()}, default
    )


def make_struct(**fields: object) -> Column:
    """Build a struct from the given fields, wrapping non-column values as literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, even if downstream filters reference them.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    repeat expensive parsing for every reference. Filters on generator output can't be pushed
    down, so the columns are produced by a single-element generator.

    A generator also starts a new method in Spark's generated code. This matters after several
    sort-merge joins, where a single method would be too large for the JVM to optimize.
    """
    return rows.select("*", inline(array(make_struct(**columns))))
