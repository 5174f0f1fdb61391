"""A small edge-case delivery with far more data quality issues than the samples.

All data, including the malformed JSON and CSV, is synthetic. It covers both DST transitions, year
boundaries, timestamps not aligned to 15-minute intervals, unknown names, ties, boundary values,
and one skewed key that accounts for a third of the rows.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from itertools import count
from zoneinfo import ZoneInfo

from tests.build import (
    FILTER_IDS,
    at,
    make_export_rows,
    to_epoch_millis,
    quarter_hour_range,
)
from wattline.market import MARKET_ZONE, STEP
from wattline.sources import schemas

REGION_IDS = (1, 2, 10_000_000_007)
TIME_RANGES = (
    ("2018-12-31 20:00", 40),
    ("2022-10-29 22:00", 24),
    ("2023-03-25 22:00", 120),
    ("2023-04-14 20:00", 16),
    ("2023-04-15 20:00", 16),
    ("2023-10-25 21:00", 40),
    ("2023-10-28 22:00", 110),
    ("2024-12-20 10:00", 8),
    ("2024-12-31 12:00", 60),
    ("2025-12-31 21:00", 20),
)
ENERGY_TYPE_CATEGORIES = {
    "wind_onshore": "renewable",
    "photovoltaics": "renewable",
    "lignite": "fossil",
    "nuclear": "other",
    "Wind_Onshore ": "Renewable",
    "tidal": None,
}
ENERGY_VALUES = (None, 0.0, -40.0, 5.0, 49.75, 50.0, 100.0, 100.0, 260.25, 9000.0)
PRICES = (
    -150.25,
    -150.0,
    -100.25,
    -100.0,
    -50.0,
    -1.0,
    0.0,
    20.0,
    50.0,
    120.0,
    300.0,
    300.25,
)
LOAD_DELAYS = [timedelta(hours=hours) for hours in (1, 1, 1, 30, 24 * 20, 24 * 500)]

CSV_HEADERS = {
    "generation": [
        "Wind onshore",
        "WIND-OFFSHORE",
        " photovoltaics ",
        "Lignite",
        "Nuclear",
    ],
    "consumption": [
        "Grid load",
        "Residual load",
        "Grid load incl. pumping",
        "grid  load",
    ],
    "price": ["Home/Zone", "Süd-Öst", "∅", "Home zone"],
}
VALID_NUMBERS = [
    "100",
    "1,234.50",
    "-20.25",
    " 7.5 ",
    "+3",
    "0",
    "2e2",
    "40",
    "12.75",
    "250",
]
INVALID_NUMBERS = [
    "-",
    "",
    "nan",
    "None",
    "12.5*",
    "1e999",
    "Infinity",
    "1f",
    "0x10",
    "١٢",
    "1 2",
]
EDGE_CASE_ITEMS = [
    "null",
    "[]",
    "[1]",
    '"text"',
    "7",
    '["1",2]',
    '[1,"2"]',
    "[1.5,2]",
    "[1,true]",
    "{}",
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    "[]",
    '{"series":{}}',
    '{"series":[[1,2]',
    '{"series":[]} x',
]


def _random_timestamps(rng: random.Random) -> list[datetime]:
    aligned = [
        t
        for start, n in TIME_RANGES
        for t in quarter_hour_range(start, n)
        if rng.random() > 0.03
    ]
    offsets = (timedelta(minutes=7), timedelta(milliseconds=1))
    return sorted(aligned + [t + rng.choice(offsets) for t in rng.sample(aligned, 12)])


def _make_raw_rows(rng: random.Random, make_values) -> list[tuple]:
    """Generate up to three versions of each reading, then duplicate one row to create skew."""
    rows = [
        (region, ts, *make_values(ts), None, ts + rng.choice(LOAD_DELAYS))
        for region in REGION_IDS
        for ts in _random_timestamps(rng)
        for _ in range(rng.choice((1, 1, 1, 2, 3)))
    ]
    return rows + [rows[100]] * (len(rows) // 2)


def _make_generation_rows(rng: random.Random) -> list[tuple]:
    def make_value_sampler(energy_type: str, category: str | None):
        categories = [category] * 8 + [None, "nuclear"]
        return lambda _: (
            energy_type,
            rng.choice(ENERGY_VALUES),
            rng.choice(categories),
        )

    rows = [
        row
        for pair in ENERGY_TYPE_CATEGORIES.items()
        for row in _make_raw_rows(rng, make_value_sampler(*pair))
    ]
    zero_generation_row = (
        4,
        at("2025-06-01"),
        "nuclear",
        0.0,
        "other",
        "2025-06-01",
        at("2025-06-02"),
    )
    return [*rows, zero_generation_row]


def _make_consumption_rows(rng: random.Random) -> list[tuple]:
    residuals = (None, -300.0, -0.25, 0.0, 80.0, 5000.0, 30_000.0)
    loads = (*ENERGY_VALUES, 40_000.0)
    return _make_raw_rows(
        rng,
        lambda _: (rng.choice(loads), rng.choice(residuals), rng.choice((None, 1.0))),
    )


def _make_price_rows(rng: random.Random) -> list[tuple]:
    def make_values(ts: datetime) -> tuple:
        is_negative_price_day = ts.day in (25, 26)
        value = (
            rng.choice(PRICES[:6] if is_negative_price_day else PRICES)
            if rng.random() > 0.02
            else None
        )
        return value, rng.choice(("day_ahead", "actual", None))

    return _make_raw_rows(rng, make_values)


def _make_lake_rows(rng: random.Random) -> list[tuple]:
    series_names = (
        "photovoltaics",
        "nuclear",
        "lignite",
        "grid_load",
        "residual_load",
        "day_ahead",
        "x",
    )
    return [
        (
            region,
            name,
            "made/up.parquet",
            loaded_at,
            ts if rng.random() > 0.02 else None,
            value,
        )
        for name in series_names
        for region, ts, value, _, loaded_at in _make_raw_rows(
            rng, lambda _: (rng.choice(ENERGY_VALUES),)
        )
        if (region, ts.year) not in ((2, 2023), (1, 2024))
    ]


def _make_api_responses(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    indexes, payloads, fetch_ids = [], [], count(1)
    chunk_starts = [to_epoch_millis(start) for start, _ in TIME_RANGES]
    series_names = (
        "wind_onshore",
        "lignite",
        "grid_load",
        "residual_load",
        "day_ahead",
    )

    def sample_fetch_time() -> datetime:
        return at("2026-02-01") + timedelta(days=rng.randrange(2))

    def make_body(start: str, length: int) -> str:
        timestamps = quarter_hour_range(start, length) + quarter_hour_range(start, 3)
        items = [
            json.dumps([to_epoch_millis(t), rng.choice((*ENERGY_VALUES, 7))])
            for t in timestamps
        ]
        items += [
            *rng.sample(EDGE_CASE_ITEMS, 4),
            f'[{to_epoch_millis(start)},1e1,"extra"]',
        ]
        rng.shuffle(items)
        return '{"meta": {"series": 1},\n "series": [' + ", ".join(items) + "]}"

    for region in REGION_IDS:
        for filter_id in (*(FILTER_IDS[name] for name in series_names), 9999):
            timestamp_lists = [
                chunk_starts,
                chunk_starts[::-1] + [1, 2, 2**41],
                chunk_starts[2:] * 2,
                [5, 5, chunk_starts[0]],
                [],
            ]
            bodies = [
                json.dumps({"timestamps": entries})
                for entries in timestamp_lists[:3] * 3 + timestamp_lists
            ]
            bodies += [
                '{"timestamps":[1,null]}',
                '{"timestamps":[1.5]}',
                '{"timestamps":["1"]}',
            ]
            for body in (*rng.sample(bodies, 2), rng.choice(MALFORMED_BODIES)):
                indexes.append(
                    (next(fetch_ids), region, filter_id, sample_fetch_time(), 200, body)
                )
            for start, length in TIME_RANGES:
                for _ in range(rng.choice((0, 1, 1, 2, 3))):
                    body = (
                        make_body(start, length)
                        if rng.random() > 0.2
                        else rng.choice(MALFORMED_BODIES)
                    )
                    status = rng.choice([200] * 8 + [503, None])
                    payloads.append(
                        (
                            next(fetch_ids),
                            region,
                            filter_id,
                            to_epoch_millis(start),
                            sample_fetch_time(),
                            status,
                            body,
                        )
                    )
    return indexes, payloads


def _format_local_time(local_ts: datetime) -> str:
    return f"{local_ts:%b} {local_ts.day}, {local_ts.year} {(local_ts.hour - 1) % 12 + 1}:{local_ts:%M %p}"


def _make_csv_lines(rng: random.Random, dataset: str, decimal_sep: str) -> list[str]:
    headers = rng.sample(
        CSV_HEADERS[dataset], len(CSV_HEADERS[dataset]) - rng.choice((0, 0, 0, 2))
    )
    lines = [
        "\ufeffStart date;End date;"
        + ";".join(f"{name} [unit] [x]" for name in headers)
    ]
    separator_map = str.maketrans(",.", ".," if decimal_sep == "," else ",.")
    for start, length in sorted(rng.sample(TIME_RANGES, 8)):
        for ts in quarter_hour_range(start, length):
            local_ts = (
                ts.replace(tzinfo=UTC)
                .astimezone(ZoneInfo(MARKET_ZONE))
                .replace(tzinfo=None)
            )
            num_values = len(headers) + rng.choice([0] * 30 + [-2, 1])
            values = [
                rng.choice(VALID_NUMBERS * 12 + INVALID_NUMBERS)
                for _ in range(num_values)
            ]
            end_text = rng.choice(
                [_format_local_time(local_ts + STEP)] * 20
                + ["", _format_local_time(local_ts)]
            )
            start_text = rng.choice(
                [_format_local_time(local_ts)] * 20
                + [f" {_format_local_time(local_ts).lower()} "]
            )
            line = ";".join(
                [
                    start_text,
                    end_text,
                    *(value.translate(separator_map) for value in values),
                ]
            )
            lines += [line] * rng.choice([1] * 40 + [0, 2])
    invalid_lines = [
        "",
        lines[0],
        "Feb 30, 2023 1:00 PM;;1",
        "Mar 26, 2023 2:30 AM;;1",
        "2023-03-01;;1",
    ]
    for invalid_line in [
        *invalid_lines,
        "Mar 5, 2023 13:15 PM;;1",
        "Mar 5, 2023 1:07 PM",
    ]:
        lines.insert(rng.randrange(1, len(lines)), invalid_line)
    return lines


def _make_export_lines(rng: random.Random) -> list[tuple]:
    rows, file_ids = [], count(1)
    for region in REGION_IDS:
        for dataset in [*CSV_HEADERS] * 2:
            decimal_sep = rng.choice(".,")
            rows += make_export_rows(
                next(file_ids),
                dataset,
                _make_csv_lines(rng, dataset, decimal_sep),
                region,
                decimal_sep,
            )
    for dataset in CSV_HEADERS:
        headerless_lines = _make_csv_lines(rng, dataset, ".")[1:30]
        rows += make_export_rows(
            next(file_ids), dataset, headerless_lines, first_line=49_990
        )
        rows += make_export_rows(
            next(file_ids), dataset, _make_csv_lines(rng, dataset, ".")[:1]
        )
        rows += make_export_rows(
            next(file_ids), dataset, ["Start date", *headerless_lines[:3]]
        )
    return rows


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Return rows for every source table except the catalog, keyed by table name."""
    rng = random.Random(seed)
    indexes, payloads = _make_api_responses(rng)
    event_days = (
        date(2023, 3, 31),
        date(2023, 4, 15),
        date(2023, 4, 15),
        date(2019, 1, 31),
        None,
    )
    return {
        schemas.RAW_GENERATION: _make_generation_rows(rng),
        schemas.RAW_CONSUMPTION: _make_consumption_rows(rng),
        schemas.RAW_PRICES: _make_price_rows(rng),
        schemas.LAKE_READINGS: _make_lake_rows(rng),
        schemas.CHUNK_INDEXES: indexes,
        schemas.CHUNK_PAYLOADS: payloads,
        schemas.EXPORT_LINES: _make_export_lines(rng),
        schemas.POLICY_EVENTS: [
            (n, day, "made up") for n, day in enumerate(event_days)
        ],
    }
