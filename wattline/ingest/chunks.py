"""Parse stored market API responses.

The API splits each series into chunks. An index response lists the chunk start timestamps, and a
payload response contains one chunk's ``[epoch milliseconds, value]`` items. Either may be an error
page, be truncated, or have been fetched multiple times.
"""

import math
import uuid
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    from_json,
    get,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from wattline.functions.clock import date_to_epoch_millis, from_epoch_millis
from wattline.functions.columns import first_match, holds, with_columns_no_pushdown
from wattline.functions.numeric import or_zero
from wattline.market import INGEST_PERIOD, Period
from wattline.operators.latest import latest

SERIES_KEY = ["region_id", "filter_id"]
CHUNK_KEY = [*SERIES_KEY, "chunk_ms"]
READING_KEY = ["region_id", "series_name", "reading_utc"]
FETCH_ORDER = ["fetched_at", "fetch_id"]
ITEM_ORDER = [*FETCH_ORDER, "position"]

INDEX_SCHEMA = "timestamps array<bigint>"
PAYLOAD_SCHEMA = "series array<array<double>>"
# Fallback schema that reads each item as JSON text. Strings and field names are first prefixed
# with an underscore: parsing strips the quotes, so a string could be mistaken for a list or number.
_IRREGULAR_PAYLOAD_SCHEMA = "_series array<string>"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_FRACTIONAL_START_PATTERN = r"\[\s*+-?[0-9]++[.eE]"
# Random field name to avoid collisions with response content.
_SENTINEL = f"seal_{uuid.uuid4().hex}"

_HTTP_OK = 200
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_TIMESTAMP_RANGE_MS = (date_to_epoch_millis(date.min), date_to_epoch_millis(date.max))


def _with_parsed_json(
    responses: DataFrame, output_col: str, body: Column, schema: str
) -> DataFrame:
    """Parse the single field of ``schema`` from the response body into ``output_col``.

    The result is null unless the status is HTTP 200 and the body is a complete JSON object.
    ``from_json`` ignores trailing text and returns partial results for malformed input, so the
    body is wrapped in an array and followed by a sentinel. The sentinel is parsed as the second
    element only if the body is exactly one JSON value.
    """
    envelope = concat(
        lit(f'{{"{_SENTINEL}":['), body, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    envelope_schema = (
        f"{_SENTINEL} array<struct<{schema}, {_SENTINEL} boolean>>, unparsed string"
    )
    parsed = from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)
    df = with_columns_no_pushdown(
        responses, parsed=when(col("http_status") == _HTTP_OK, parsed)
    )
    content, sentinel = (get(col("parsed")[_SENTINEL], index) for index in (0, 1))
    is_valid = sentinel[_SENTINEL] & col("parsed.unparsed").isNull()
    return df.withColumn(output_col, when(is_valid, content[schema.split()[0]])).drop(
        "parsed"
    )


def get_latest_indexes(indexes: DataFrame) -> DataFrame:
    """Return the ``timestamps`` of each polled series' latest valid index; null if it has none."""
    is_valid = ~exists("timestamps", isnull)
    latest_index = F.max(when(is_valid, struct(*FETCH_ORDER, "timestamps")))
    parsed_indexes = _with_parsed_json(indexes, "timestamps", col("body"), INDEX_SCHEMA)
    return parsed_indexes.groupBy(SERIES_KEY).agg(
        latest_index["timestamps"].alias("timestamps")
    )


def build_fetch_plan(indexes: DataFrame, period: Period = INGEST_PERIOD) -> DataFrame:
    """Select the chunks required for a period from the output of ``get_latest_indexes``.

    Includes the chunk overlapping the period's start. If a series has no chunk starting in the
    period, all its earlier chunks are included and only the latest is flagged ``for_export``.
    """
    start = date_to_epoch_millis(period.start)
    end = date_to_epoch_millis(period.end)
    candidates = array_distinct(F.filter("timestamps", lambda chunk: chunk <= end))
    preceding_chunk = array_max(F.filter("candidates", lambda chunk: chunk < start))
    for_export = col("chunk_ms") >= col("first_needed")
    return (
        indexes.withColumn("candidates", candidates)
        .withColumn("first_needed", coalesce(preceding_chunk, lit(start)))
        .withColumn("ended_before", array_max("candidates") < start)
        .withColumn("chunk_ms", explode("candidates"))
        .filter(for_export | col("ended_before"))
        .select(*CHUNK_KEY, for_export.alias("for_export"))
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add a ``series`` column with each payload's items as numeric arrays; null if it is invalid.

    Nearly all payloads match ``PAYLOAD_SCHEMA``. The rest use a slower fallback that sets
    malformed items to null without affecting other items. Timestamps that aren't integer
    literals, such as ``1.7e12``, also become null.
    """

    def parse_item(elements: Column) -> Column:
        epoch_ms = get(elements, 0).try_cast("long")
        value = get(elements, 1)
        is_pair = (size(elements) >= 2) & (
            value.isNull() | value.try_cast("double").isNotNull()
        )
        return when(is_pair, array(epoch_ms.cast("double"), value.try_cast("double")))

    regular_body = when(~col("body").rlike(_FRACTIONAL_START_PATTERN), col("body"))
    irregular_body = when(
        isnull("regular"), regexp_replace("body", _JSON_STRING, '"_$1"')
    )
    df = _with_parsed_json(payloads, "regular", regular_body, PAYLOAD_SCHEMA)
    df = _with_parsed_json(df, "irregular", irregular_body, _IRREGULAR_PAYLOAD_SCHEMA)
    items = transform("irregular", lambda item: from_json(item, "array<string>"))
    series = coalesce("regular", transform(items, parse_item))
    return df.withColumn("series", series).drop("regular", "irregular")


def explode_payload_items(
    parsed_payloads: DataFrame, series_lookup: DataFrame
) -> DataFrame:
    """Join payloads to a ``series_by_filter`` lookup and explode them to one row per valid item.

    A valid item is an array starting with integer milliseconds (``epoch_ms``) and a finite number
    or null (``reading``). ``position`` breaks ties between duplicates within a response.
    """
    epoch_ms = get("item", 0)
    value = get("item", 1)
    metadata_cols = ["region_id", "dataset", "series_name", *FETCH_ORDER]
    return (
        parsed_payloads.join(series_lookup, "filter_id")
        .select(*metadata_cols, posexplode("series").alias("position", "item"))
        .filter(size("item") >= 2)
        .filter(epoch_ms.between(*_TIMESTAMP_RANGE_MS))
        .filter(value.isNull() | (F.abs(value) < math.inf))
        .withColumns({"epoch_ms": epoch_ms.try_cast("long"), "reading": value})
        .drop("item")
    )


def get_latest_readings(items: DataFrame) -> DataFrame:
    """Return the most recently fetched non-null value per region, series and timestamp."""
    non_null_items = items.filter(col("reading").isNotNull())
    return latest(
        non_null_items, ["region_id", "series_name", "epoch_ms"], ITEM_ORDER
    ).select(
        "region_id",
        "series_name",
        from_epoch_millis("epoch_ms").alias("reading_utc"),
        "dataset",
        "reading",
        *FETCH_ORDER,
    )


def later_fetches(readings: DataFrame) -> DataFrame:
    """Deduplicate rows from ``get_latest_readings`` by key, keeping the most recent fetch."""
    return latest(readings, READING_KEY, FETCH_ORDER)


def find_missing_chunks(plan: DataFrame, parsed_payloads: DataFrame) -> DataFrame:
    """Return planned chunks with no valid payload, with the outcome of the last fetch attempt."""
    attempts = parsed_payloads.groupBy(CHUNK_KEY).agg(
        count("*").alias("attempts"),
        bool_or(col("series").isNotNull()).alias("succeeded"),
        F.max(struct(*FETCH_ORDER, "http_status")).alias("last"),
    )
    status = col("last.http_status")
    reasons = {
        "never_fetched": col("attempts").isNull(),
        "timeout": status.isNull(),
        "bad_body": status == _HTTP_OK,
    }
    return (
        plan.join(attempts, CHUNK_KEY, "left")
        .filter(~holds(col("succeeded")))
        .select(
            *CHUNK_KEY,
            or_zero("attempts").alias("attempts"),
            status.alias("last_status"),
            col("last.fetched_at").alias("last_fetched_at"),
            first_match(reasons, "http_error").alias("reason"),
        )
    )
