from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import lit

from tests.build import at, make_df, quarter_hour_range
from wattline.functions import bitsets, calendar, clock, text
from wattline.functions.columns import bucketize
from wattline.functions.numeric import percent_change, round_half_up
from wattline.market import MARKET_ZONE, Period


def evaluate_expression(spark, data_type, values, expression):
    """Evaluate ``expression`` with ``values`` in column ``x`` and map each input to its result."""
    result_df = make_df(spark, f"x {data_type}", [(value,) for value in values]).select(
        "x", expression
    )
    return dict(map(tuple, result_df.collect()))


def assert_evaluates_to(spark, data_type, expression, expected):
    assert evaluate_expression(spark, data_type, expected, expression) == expected


def test_local_time_conversions_match_zoneinfo(spark):
    """The date ranges cover the DST transitions of both the market and session time zones."""
    starts = (
        "2023-03-11",
        "2023-03-25",
        "2023-10-28",
        "2023-11-04",
        "2023-12-31",
        "1969-12-31",
    )
    timestamps = [ts for start in starts for ts in quarter_hour_range(start, 192)]
    timestamps.append(at("2023-10-29 00:59:59.999999"))
    local_times = {
        ts: ts.replace(tzinfo=UTC).astimezone(ZoneInfo(MARKET_ZONE))
        for ts in timestamps
    }
    assert_evaluates_to(
        spark,
        "timestamp_ntz",
        clock.local_date("x"),
        {ts: local.date() for ts, local in local_times.items()},
    )
    assert_evaluates_to(
        spark,
        "timestamp_ntz",
        clock.local_hour("x"),
        {ts: local.hour for ts, local in local_times.items()},
    )
    naive_times = {ts: local.replace(tzinfo=None) for ts, local in local_times.items()}
    assert_evaluates_to(spark, "timestamp_ntz", clock.local_time("x"), naive_times)
    hour_starts = {
        ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    }
    assert_evaluates_to(spark, "timestamp_ntz", clock.hour_start("x"), hour_starts)


def test_local_midnight_utc_accounts_for_dst(spark):
    expected = {
        date(2023, 3, 26): at("2023-03-25 23:00"),
        date(2023, 3, 27): at("2023-03-26 22:00"),
    }
    assert_evaluates_to(spark, "date", clock.local_midnight_utc("x"), expected)


def test_sunday_week_matches_strftime_week_number(spark):
    days = [date(2018, 1, 1) + timedelta(days=n) for n in range(3_300)]
    assert_evaluates_to(
        spark,
        "date",
        calendar.sunday_week("x"),
        {day: int(f"{day:%U}") for day in days},
    )


def test_ties_round_away_from_zero_despite_floating_point_error(spark):
    expected = {
        1.005: 1.01,
        -1.005: -1.01,
        0.125 - 1e-12: 0.13,
        0.125 - 1e-8: 0.12,
        None: None,
    }
    assert_evaluates_to(
        spark, "double", round_half_up("x"), {**expected, 20_000_000.125: 20_000_000.13}
    )


def test_percent_change_is_positive_for_increase_from_negative_base(spark):
    assert_evaluates_to(
        spark,
        "double",
        percent_change("x", lit(10.0)),
        {-10.0: 200.0, 0.0: None, 20.0: -50.0},
    )


def test_bucketize_excludes_upper_bounds_and_maps_null_to_last_label(spark):
    label = bucketize("x", {"low": 0, "middle": 20}, "high")
    assert_evaluates_to(
        spark,
        "double",
        label,
        {-0.01: "low", 0.0: "middle", 20.0: "high", None: "high"},
    )


def test_bitset_encoding_round_trips_known_names(spark):
    known_names = ("a", "b", "c")
    decoded = bitsets.decode_names(bitsets.encode_name("x", known_names), known_names)
    assert_evaluates_to(
        spark, "string", decoded, {"a": ["a"], "c": ["c"], "A": [], None: []}
    )


def test_count_distinct_small_ignores_duplicates_and_nulls(spark):
    df = make_df(spark, "x int", [(0,), (63,), (63,), (5,), (None,)])
    assert df.select(bitsets.count_distinct_small("x")).first()[0] == 3


def test_parses_only_finite_decimal_numbers(spark):
    valid = {
        "1,234.50": 1234.5,
        "  -7 ": -7.0,
        "+2e3": 2000.0,
        "0": 0.0,
        ".5": 0.5,
        "5.": 5.0,
    }
    # Synthetic malformed fields.
    invalid = [
        "-",
        "",
        "nan",
        "None",
        "12.5*",
        "1e999",
        "-1e999",
        "inf",
        "1d",
        "0x1p3",
        "5\n",
        "٣",
    ]
    assert_evaluates_to(
        spark, "string", text.number("x", lit(".")), {**valid, **dict.fromkeys(invalid)}
    )
    assert_evaluates_to(
        spark, "string", text.number("x", lit(",")), {"1.234,50": 1234.5, "1,2,3": None}
    )


def test_parses_only_portal_timestamp_format(spark):
    valid = {
        "Mar 5, 2023 1:15 PM": datetime(2023, 3, 5, 13, 15),
        " dec 31, 2023 12:00 am ": datetime(2023, 12, 31),
        "FEB 29, 2024 12:45 PM": datetime(2024, 2, 29, 12, 45),
        "Mar 12, 2023 2:30 AM": datetime(2023, 3, 12, 2, 30),
    }
    # Synthetic malformed fields.
    invalid = ["Feb 29, 2023 1:00 AM", "Mar 5, 2023 13:15 PM", "Mar/5/2023 1:15 PM", ""]
    invalid += [
        "Start date",
        "March 5, 2023 1:15 PM",
        "Mar 5, 2023 1:15 PM x",
        "Mar 5, 23 1:15 PM",
    ]
    invalid += [
        "Mar 5, 2023 0:15 AM",
        "Mar 005, 2023 1:15 PM",
        "Mar 5, +292023 1:15 PM",
    ]
    parsed = clock.from_epoch_seconds(text.wall_seconds(text.normalize_field("x")))
    assert_evaluates_to(spark, "string", parsed, {**valid, **dict.fromkeys(invalid)})


def test_normalizes_headers_to_column_names(spark):
    headers = ["Home/Zone [EUR/MWh] x", " Süd  Ost  [€] [y]", "∅ [x]", "A[b]"]
    strict_names = ["home_zone", "s_d_ost", "", "a_b"]
    simple_names = ["home/zone", "_süd__ost_", "∅", "a[b]"]
    assert_evaluates_to(
        spark,
        "string",
        text.column_name("x"),
        dict(zip(headers, strict_names, strict=True)),
    )
    assert_evaluates_to(
        spark,
        "string",
        text.simple_name("x"),
        dict(zip(headers, simple_names, strict=True)),
    )


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        Period(date(2024, 1, 2), date(2024, 1, 1))
