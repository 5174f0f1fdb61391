"""Calendar attributes of dates. Day and month names are in English regardless of locale."""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    dayofweek,
    dayofyear,
    element_at,
    floor,
    lit,
    lpad,
    quarter,
    trunc,
)

from wattline.functions.columns import ColumnOrName, as_column
from wattline.market import Period

DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def sunday_week(day: ColumnOrName) -> Column:
    """Return the Sunday-based week of the year, or 0 before the first Sunday."""
    return floor((dayofyear(day) + 7 - dayofweek(day)) / 7).cast("int")


def day_name(day: ColumnOrName) -> Column:
    return element_at(lit(list(DAY_NAMES)), dayofweek(day))


def month_name(month_number: ColumnOrName) -> Column:
    return element_at(lit(list(MONTH_NAMES)), as_column(month_number))


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(as_column(day).cast("date"), "month")


def pad_two_digits(number: ColumnOrName) -> Column:
    return lpad(as_column(number).cast("string"), 2, "0")


def year_month(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Format a year and month as ``yyyy-MM``, or ``yyyy`` if the month is null."""
    return concat_ws(
        "-", lpad(as_column(year).cast("string"), 4, "0"), pad_two_digits(month)
    )


def in_period(day: ColumnOrName, period: Period) -> Column:
    """Check whether a date is within the period, inclusive of both bounds."""
    return as_column(day).between(period.start, period.end)


def lag_one_year(value: ColumnOrName, keys: Sequence[str], month_col: str) -> Column:
    """Return the value from exactly 12 months earlier. Requires one row per key and month."""
    window = Window.partitionBy(*keys).orderBy(
        12 * F.year(month_col) + F.month(month_col)
    )
    return F.max(value).over(window.rangeBetween(-12, -12))


_DATE_ATTRIBUTES = {
    "year": F.year,
    "month": F.month,
    "quarter": quarter,
    "week": sunday_week,
    "day_of_week_num": dayofweek,
    "day_of_week_name": day_name,
}
YEAR_PARTS = ("year", "month", "quarter")
SHORT_CALENDAR = (*YEAR_PARTS, "week", "day_of_week_name")
FULL_CALENDAR = tuple(_DATE_ATTRIBUTES)


def calendar_columns(day: ColumnOrName, names: tuple[str, ...]) -> list[Column]:
    """Return the requested date attributes as columns aliased to their names."""
    return [_DATE_ATTRIBUTES[name](day).alias(name) for name in names]
