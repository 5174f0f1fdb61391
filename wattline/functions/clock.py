"""Conversions between UTC timestamps, epoch time and the market's local time.

All timestamps are ``timestamp_ntz``. They are never cast to ``timestamp_ltz``, which would make
results depend on the session time zone; this rules out ``date_trunc`` and ``timestampdiff``.
Time zone rules are applied to epoch seconds instead. This is also several times faster than
``convert_timezone``, which looks up both zones by name for every row.
"""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_seconds,
    when,
    window,
)

from wattline.functions.columns import ColumnOrName, as_column, holds
from wattline.market import MARKET_ZONE, STEP, STEP_SECONDS, Period

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_EPOCH = datetime(1970, 1, 1)
_MILLISECOND = timedelta(milliseconds=1)
# Range predicates are evaluated for every scanned row, which is several times slower with dozens.
_MAX_RANGES = 8


def instant(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def date_to_epoch_millis(day: date) -> int:
    """Return midnight UTC of ``day`` in epoch milliseconds."""
    return (day - _EPOCH.date()) // _MILLISECOND


def interval_since_epoch(timestamp: ColumnOrName) -> Column:
    """Return the exact interval from the Unix epoch to the timestamp."""
    return as_column(timestamp) - instant(_EPOCH)


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return whole seconds since the Unix epoch."""
    return interval_since_epoch(timestamp).cast("long")


def seconds_to_interval(seconds: ColumnOrName) -> Column:
    """Convert whole seconds to an interval."""
    return as_column(seconds).cast("interval second")


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    return instant(_EPOCH) + seconds_to_interval(seconds)


def from_epoch_millis(millis: ColumnOrName) -> Column:
    return instant(_EPOCH) + lit(_MILLISECOND) * as_column(millis)


def period_index(timestamp: ColumnOrName, length: timedelta) -> Column:
    """Return the number of whole periods of ``length`` between the epoch and the timestamp."""
    return floor(epoch_seconds(timestamp) / length.total_seconds())


def grid_offset(timestamp: ColumnOrName) -> Column:
    """Return a timestamp's offset from the start of its 15-minute interval, normally zero.

    Two timestamps can only be a whole number of steps apart if they have the same offset.
    """
    return interval_since_epoch(timestamp) - seconds_to_interval(
        period_index(timestamp, STEP) * STEP_SECONDS
    )


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. As with any time window, null timestamps are filtered out."""
    return window(timestamp, "1 hour")["start"]


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return whole minutes from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("interval minute").cast("long")


def in_year(timestamp: ColumnOrName, year: int) -> Column:
    """Build a year range filter that, unlike ``year(timestamp) = ...``, pushes down to Parquet."""
    timestamp = as_column(timestamp)
    return (timestamp >= instant(date(year, 1, 1))) & (
        timestamp < instant(date(year + 1, 1, 1))
    )


def _utc_to_local_seconds(utc: Column, zone: str = MARKET_ZONE) -> Column:
    return unix_seconds(from_utc_timestamp(timestamp_seconds(utc), zone))


def _local_to_earliest_utc_seconds(
    local_seconds: Column, zone: str = MARKET_ZONE
) -> Column:
    return unix_seconds(to_utc_timestamp(timestamp_seconds(local_seconds), zone))


def local_time(utc: ColumnOrName) -> Column:
    """Convert a UTC timestamp to the market's local time."""
    seconds = epoch_seconds(utc)
    return as_column(utc) + seconds_to_interval(
        _utc_to_local_seconds(seconds) - seconds
    )


def local_date(utc: ColumnOrName) -> Column:
    """Return the market's local date for a UTC timestamp."""
    days = floor(_utc_to_local_seconds(epoch_seconds(utc)) / SECONDS_PER_DAY)
    return date_from_unix_date(days.cast("int"))


def local_hour(utc: ColumnOrName) -> Column:
    """Return the market's local hour of day for a UTC timestamp."""
    hours = floor(_utc_to_local_seconds(epoch_seconds(utc)) / SECONDS_PER_HOUR)
    return pmod(hours, 24).cast("int")


def local_midnight_utc(day: ColumnOrName) -> Column:
    """Return the UTC timestamp at which a local date begins."""
    return from_epoch_seconds(
        _local_to_earliest_utc_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)
    )


def in_local_period(utc: ColumnOrName, period: Period) -> Column:
    """Check whether a timestamp's local date is in the period. Supports predicate pushdown."""
    start = lit(period.start)
    end_exclusive = lit(period.end) + 1
    utc = as_column(utc)
    return (utc >= local_midnight_utc(start)) & (
        utc < local_midnight_utc(end_exclusive)
    )


def local_dates_pruning_filter(utc: ColumnOrName, days: Iterable[date]) -> Column:
    """Build a pushdown filter covering the given local dates with at most ``_MAX_RANGES`` ranges.

    Only the largest gaps between dates are excluded, so callers must also apply an exact filter.
    """
    days = sorted(set(days))
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(days)
        if (next_day - prev_day).days > 1
    ]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    bounds = [*days[:1], *(day for gap in largest_gaps for day in gap), *days[-1:]]
    periods = map(Period, bounds[::2], bounds[1::2])
    return reduce(or_, (in_local_period(utc, period) for period in periods), lit(False))


def is_ambiguous_time(local_seconds: Column, zone: str = MARKET_ZONE) -> Column:
    """Check whether a local time, in epoch seconds, falls in the hour repeated when DST ends."""
    one_hour_later = (
        _local_to_earliest_utc_seconds(local_seconds, zone) + SECONDS_PER_HOUR
    )
    return _utc_to_local_seconds(one_hour_later, zone) == local_seconds


def utc_seconds(
    local_seconds: Column, is_second_occurrence: Column, zone: str = MARKET_ZONE
) -> Column:
    """Convert a local time to UTC, both in epoch seconds.

    Ambiguous times resolve to daylight saving time unless ``is_second_occurrence`` is true.
    Nonexistent times in the spring DST gap resolve to the transition instant.
    """
    earliest_utc = _local_to_earliest_utc_seconds(local_seconds, zone)
    return earliest_utc + (
        when(
            _utc_to_local_seconds(earliest_utc, zone) != local_seconds,
            -pmod(local_seconds, SECONDS_PER_HOUR),
        )
        .when(
            holds(is_second_occurrence) & is_ambiguous_time(local_seconds, zone),
            SECONDS_PER_HOUR,
        )
        .otherwise(0)
    )
