"""Parse headers, timestamps and values from the lines of market CSV files.

Files differ in their columns and column order, so they can't share one CSV schema. Their lines
are rows of one table instead. File metadata (the header and the DST fallback positions) is
aggregated into one row per file and joined to the lines. No step needs a whole file in one
task, so files may be of any length.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    collect_list,
    floor,
    get,
    inline,
    lag,
    lit,
    map_from_entries,
    nullifzero,
    posexplode,
    size,
    split,
    struct,
    substring_index,
    transform,
    trim,
    try_element_at,
    when,
)

from wattline.functions import text
from wattline.functions.clock import (
    SECONDS_PER_HOUR,
    from_epoch_seconds,
    is_ambiguous_time,
    utc_seconds,
)
from wattline.functions.columns import (
    first_match,
    make_struct,
    with_columns_no_pushdown,
)
from wattline.market import MARKET_ZONE, REPEATED_HOUR, STEP_MINUTES
from wattline.operators.blocks import (
    BLOCK_COLUMN,
    PREVIOUS_COLUMN,
    filter_consecutive_pairs,
)
from wattline.operators.lookup import LookupTable
from wattline.operators.ranking import top_n_per_group
from wattline.sources.delivery import Delivery
from wattline.sources.schemas import EXPORT_LINES

# Field positions are 1-based. The first two fields are the start and end times.
TIME_FIELDS = 2
# Deduplication order for lines with the same timestamp: latest download, then latest line.
LINE_ORDER = ["file_id", "line_no"]

_LINES_PER_BLOCK = 50_000
# Start times have minute precision, so an hour has at most 60 increasing values before a fallback.
_LINES_UNTIL_FALL_BACK = 61
# Parsing more numeric columns per step makes the generated method too long for the JVM to compile.
_NUMBERS_PER_STEP = 3


@dataclass(frozen=True)
class CsvFormat:
    """CSV format options. The defaults match the market portal's downloads.

    ``time_pattern`` is a Spark datetime pattern such as ``dd.MM.yyyy HH:mm``; without one, times
    look like ``Mar 5, 2023 1:15 PM``. They are local times in ``zone``, ``interval_minutes`` apart.
    """

    separator: str = ";"
    time_pattern: str | None = None
    zone: str = MARKET_ZONE
    interval_minutes: int = STEP_MINUTES

    def fields(self, limit: int = -1) -> Column:
        """Split a line into string fields. The files never use quoting, so a plain split is safe."""
        return split("line_text", re.escape(self.separator), limit)

    def prepared(self, field: Column) -> Column:
        """Normalize a timestamp field for parsing by ``wall_seconds``."""
        return trim(field) if self.time_pattern else text.normalize_field(field)

    def wall_seconds(self, normalized_col: str) -> Column:
        if self.time_pattern:
            return text.parse_local_seconds(normalized_col, self.time_pattern)
        return text.wall_seconds(normalized_col)

    def may_repeat(self) -> Column:
        """Return a text prefilter that lets most lines skip the ambiguous DST hour check."""
        if self.time_pattern or self.zone != MARKET_ZONE:
            return lit(True)
        return substring_index("line_text", ":", 1).endswith(str(REPEATED_HOUR))


def is_readable() -> Column:
    """Check whether a line from ``MarketFiles.with_local_times`` has a parseable start time."""
    return col("local_seconds").isNotNull()


def _start_hour() -> Column:
    return floor(col("local_seconds") / SECONDS_PER_HOUR)


def _position_of(name: Column | str) -> Column:
    """Return the first field position of ``name`` in the header's ``names``, or null if absent."""
    return (nullifzero(array_position("names", name)) + TIME_FIELDS).cast("int")


def _number_at(position: Column) -> Column:
    return text.number(get("fields", position - 1), "decimal_mark")


def _find_dst_fallback_lines(parsed_df: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Find the first ``line_no`` with a non-increasing start per file and ambiguous ``hour``."""
    hour_keys = ["file_id", "hour"]
    is_ambiguous = is_ambiguous_time(col("local_seconds"), csv_format.zone)
    ambiguous_df = parsed_df.filter(csv_format.may_repeat() & is_ambiguous).select(
        *LINE_ORDER, "local_seconds", _start_hour().alias("hour")
    )
    previous_start = lag("local_seconds").over(
        Window.partitionBy(hour_keys).orderBy("line_no")
    )
    return (
        top_n_per_group(
            ambiguous_df, hour_keys, ["line_no"], _LINES_UNTIL_FALL_BACK, rank="place"
        )
        .withColumn("falls_back", col("local_seconds") <= previous_start)
        .filter("falls_back")
        .groupBy(hour_keys)
        .agg(F.min("line_no").alias("line_no"))
    )


class MarketFiles:
    """Parser for market CSV files stored as one row per line in an ``export_lines`` table.

    Methods that take ``datasets`` filter to those datasets, or include all if none are given.
    """

    def __init__(
        self, lines_df: DataFrame, csv_format: CsvFormat = CsvFormat()
    ) -> None:
        self.format = csv_format
        self._headers = lines_df.filter(col("line_no") == 1)
        self._body = lines_df.filter(col("line_no") > 1)

    @classmethod
    def delivered(
        cls, delivery: Delivery, csv_format: CsvFormat = CsvFormat()
    ) -> "MarketFiles":
        """Load the market files from a delivery."""
        return cls(delivery.read(EXPORT_LINES), csv_format)

    def header_columns(self) -> DataFrame:
        """Return the position, heading and two normalized names of each file's value fields."""
        indexed_fields = posexplode(self.format.fields()).alias("index", "heading")
        headings_df = self._headers.select("file_id", indexed_fields)
        return headings_df.filter(col("index") >= TIME_FIELDS).select(
            "file_id",
            (col("index") + 1).alias("position"),
            "heading",
            text.column_name("heading").alias("column_name"),
            text.simple_name("heading").alias("simple_name"),
        )

    def with_local_times(self, *datasets: str) -> DataFrame:
        """Return the data lines with ``start_local``, ``end_local`` and ``end_repaired``.

        All three are null if the start can't be parsed. The end is always the start plus the
        interval, and is flagged as repaired if the file's value differs. ``local_seconds`` is
        the start in epoch seconds, which makes arithmetic cheaper.
        """
        return (
            self._started.filter(col("dataset").isin(*datasets))
            if datasets
            else self._started
        )

    def with_times(self, *datasets: str) -> DataFrame:
        """Return ``with_local_times`` plus ``start_utc`` and its epoch value, ``utc_seconds``.

        Only line order disambiguates the repeated hour when DST ends: a file's lines in that hour
        are DST until the first non-increasing start time, and standard time from that line on.
        """
        return self._with_file_facts(self.with_local_times(*datasets))

    def readable(self, *datasets: str) -> DataFrame:
        """Return the lines from ``with_times`` that have a parseable start time."""
        return self.with_times(*datasets).filter(is_readable())

    def unreadable(self, *datasets: str) -> DataFrame:
        """Return the raw lines whose start time can't be parsed."""
        return (
            self.with_local_times(*datasets)
            .filter(~is_readable())
            .select(self._body.columns)
        )

    def with_values(self, value_cols: Sequence[str], *datasets: str) -> DataFrame:
        """Return the readable lines with ``value_cols`` parsed as numbers, or null where missing.

        The ``positions`` array holds each column's position in the source file, or null if absent.
        """
        lines_df = self.with_local_times(*datasets).filter(is_readable())
        df = self._with_file_facts(
            lines_df, array(*map(_position_of, value_cols)).alias("positions")
        )
        df = with_columns_no_pushdown(df, fields=self.format.fields())
        values = [
            (name, _number_at(get("positions", index)))
            for index, name in enumerate(value_cols)
        ]
        for offset in range(0, len(values), _NUMBERS_PER_STEP):
            df = with_columns_no_pushdown(
                df, **dict(values[offset : offset + _NUMBERS_PER_STEP])
            )
        return df.drop("fields")

    def one_row_per_column(self, *datasets: str) -> DataFrame:
        """Unpivot each readable line to one ``value`` per distinct ``column_name`` in its file."""
        columns = transform(
            array_distinct("names"),
            lambda name: make_struct(column_name=name, position=_position_of(name)),
        )
        lines_df = self.with_local_times(*datasets).filter(is_readable())
        return (
            self._with_file_facts(lines_df, columns.alias("columns"))
            .withColumn("fields", self.format.fields())
            .select("*", inline("columns"))
            .withColumn("value", _number_at(col("position")))
            .drop("fields", "columns", "position")
        )

    @cached_property
    def _started(self) -> DataFrame:
        start_field = substring_index("line_text", self.format.separator, 1)
        text_cols = {
            "start_text": self.format.prepared(start_field),
            "end_text": self.format.prepared(
                get(self.format.fields(TIME_FIELDS + 1), 1)
            ),
        }
        start, parsed_end = map(self.format.wall_seconds, text_cols)
        expected_end = col("local_seconds") + 60 * self.format.interval_minutes
        time_cols = {
            "start_local": from_epoch_seconds("local_seconds"),
            "end_local": from_epoch_seconds(expected_end),
            "end_repaired": when(is_readable(), ~expected_end.eqNullSafe(parsed_end)),
        }
        parsed_df = with_columns_no_pushdown(
            self._body.withColumns(text_cols), local_seconds=start
        )
        return parsed_df.withColumns(time_cols).drop(*text_cols)

    @cached_property
    def _file_facts(self) -> LookupTable:
        """Per-file lookup of header ``names`` and each ambiguous hour's first standard-time line."""
        fields = self.format.fields()
        headings = F.slice(fields, TIME_FIELDS + 1, size(fields))
        names = transform(headings, text.column_name)
        headers_df = self._headers.select("file_id", names.alias("names"))
        fallback_map = map_from_entries(collect_list(struct("hour", "line_no")))
        fallbacks_by_file = _find_dst_fallback_lines(
            self._started, self.format
        ).groupBy("file_id")
        metadata_df = headers_df.join(
            fallbacks_by_file.agg(fallback_map.alias("winter_starts")),
            "file_id",
            "full",
        )
        return LookupTable(metadata_df, ["file_id"])

    def _with_file_facts(self, lines_df: DataFrame, *header_exprs: Column) -> DataFrame:
        """Add the UTC start and columns derived from the header's ``names`` in a single join."""
        joined_df = self._file_facts.join_to(
            lines_df, columns=["winter_starts", *header_exprs]
        )
        is_after_fallback = col("line_no") >= try_element_at(
            "winter_starts", _start_hour()
        )
        start = utc_seconds(col("local_seconds"), is_after_fallback, self.format.zone)
        return (
            with_columns_no_pushdown(joined_df, utc_seconds=start)
            .withColumn("start_utc", from_epoch_seconds("utc_seconds"))
            .drop("winter_starts")
        )


def irregular_steps(
    readable_df: DataFrame, interval_minutes: int = STEP_MINUTES
) -> DataFrame:
    """Find lines that don't start ``interval_minutes`` after their file's previous readable line.

    If only the local step is irregular, ``kind`` is ``clock_change``. Otherwise it is ``gap`` or
    ``overlap``, depending on the UTC step.
    """
    time_cols = ("local_seconds", "utc_seconds")
    local_step, utc_step = (
        floor((col(name) - col(PREVIOUS_COLUMN)[name]) / 60) for name in time_cols
    )
    block_id = floor(col("line_no") / _LINES_PER_BLOCK).alias(BLOCK_COLUMN)
    starts_df = readable_df.select(*LINE_ORDER, *time_cols, block_id)
    is_irregular = (local_step != interval_minutes) | (utc_step != interval_minutes)
    kind_rules = {
        "clock_change": utc_step == interval_minutes,
        "gap": utc_step > interval_minutes,
    }
    return filter_consecutive_pairs(
        starts_df, ["file_id"], "line_no", is_irregular
    ).select(
        *LINE_ORDER,
        from_epoch_seconds("local_seconds").alias("start_local"),
        local_step.alias("local_step_minutes"),
        utc_step.alias("utc_step_minutes"),
        first_match(kind_rules, "overlap").alias("kind"),
    )
