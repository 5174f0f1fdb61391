"""Parsers for the headers, timestamps and numbers in market CSV files."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    concat_ws,
    find_in_set,
    lit,
    lower,
    nullif,
    regexp_replace,
    regexp_substr,
    replace,
    substring,
    substring_index,
    trim,
    try_to_timestamp,
    unix_date,
    unix_seconds,
    when,
)

from wattline.functions.calendar import MONTH_NAMES
from wattline.functions.columns import ColumnOrName, as_column, flag

# Matches source timestamps such as "Mar 5, 2023 1:15 PM" after lowercasing.
_LOCAL_TIME_PATTERN = (
    r"^[a-z]{3} [0-9]{1,2}, [0-9]{4} (?:0?[1-9]|1[0-2]):[0-5][0-9] [ap]m\z"
)
_SHORT_MONTHS = ",".join(name[:3].lower() for name in MONTH_NAMES)
# Optional sign, ASCII digits with at most one decimal point, optional exponent.
_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def _header_base_name(heading: ColumnOrName) -> Column:
    return lower(substring_index(heading, " [", 1))


def column_name(heading: ColumnOrName) -> Column:
    """A heading as an identifier: ``Home/Zone [EUR/MWh] x`` gives ``home_zone``."""
    return btrim(
        regexp_replace(_header_base_name(heading), "[^a-z0-9]+", "_"), lit("_")
    )


def simple_name(heading: ColumnOrName) -> Column:
    """Lowercase a header, strip its unit and replace spaces with underscores: ``home/zone``."""
    return replace(_header_base_name(heading), lit(" "), lit("_"))


def normalize_field(field: ColumnOrName) -> Column:
    """Trim and lowercase a field."""
    return lower(trim(field))


def wall_seconds(field: ColumnOrName) -> Column:
    """Parse a local timestamp, already cleaned by ``normalize_field``, into epoch seconds.

    Returns null for other formats and invalid dates. Spark's timestamp parser isn't used because
    it is too lenient and depends on session settings.
    """
    month = find_in_set(substring(field, 1, 3), lit(_SHORT_MONTHS))
    day = substring_index(substring(field, 5, 3), ",", 1)
    year = substring(substring_index(field, ",", -1), 2, 4)
    days = unix_date(concat_ws("-", year, month, day).try_cast("date")).cast("long")
    hour = substring(field, -8, 2).cast("int") % 12 + 12 * flag(
        as_column(field).endswith("pm")
    )
    minute = substring(field, -5, 2).cast("int")
    return when(
        as_column(field).rlike(_LOCAL_TIME_PATTERN),
        ((days * 24 + hour) * 60 + minute) * 60,
    )


def parse_local_seconds(field: ColumnOrName, pattern: str) -> Column:
    """Parse a local timestamp into epoch seconds using a Spark datetime pattern; null on failure.

    Parsing uses a fixed offset, so the session time zone and its DST transitions have no effect.
    """
    return unix_seconds(try_to_timestamp(concat(field, lit(" Z")), lit(f"{pattern} X")))


def number(field: ColumnOrName, decimal_separator: ColumnOrName) -> Column:
    """Parse a number such as ``1,234.50``, or ``1.234,50`` if the decimal separator is ``,``.

    Returns null for anything but a finite decimal. A plain cast would accept ``nan`` and ``1f``.
    """
    text = trim(field)
    point = lit(".")
    comma = lit(",")
    normalized = when(
        as_column(decimal_separator) == comma,
        replace(replace(text, point), comma, point),
    ).otherwise(replace(text, comma))
    value = regexp_substr(normalized, lit(_DECIMAL_PATTERN)).cast("double")
    return nullif(nullif(value, lit(math.inf)), lit(-math.inf))
