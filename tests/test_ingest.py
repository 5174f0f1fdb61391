import csv
from collections import Counter
from datetime import date

import pytest

from tests.build import (
    at,
    row_counts_by_file,
    make_df,
    generation,
    index,
    to_epoch_millis,
    payload,
    reading,
    collect_sorted,
    write_delivery,
    count_rows_written_since,
)
from tests.compare import assert_matches_sql
from wattline.ingest import chunks, queries
from wattline.ingest.catalog import series_by_filter
from wattline.ingest.exports import export_prices
from wattline.ingest.gates import Night, apply_quality_gates, validate_and_load
from wattline.ingest.lake import Lake, ingest
from wattline.ingest.load import RawZone, load_years
from wattline.ingest.publish import publish_readings, read_published
from wattline.market import Period
from wattline.quality.queries import dq_missing_chunks
from wattline.sources import schemas
from wattline.sources.delivery import Delivery
from wattline.sources.imports import PUBLISHED_SERIES
from wattline.sources.tables import Table

YEAR_2024 = Period(date(2024, 1, 1), date(2025, 1, 1))


@pytest.fixture
def catalog(spark):
    return make_df(spark, schemas.SERIES_CATALOG, PUBLISHED_SERIES)


@pytest.mark.parametrize(
    ("listed", "planned"),
    [
        (
            ["2023-01-01", "2023-12-25", "2024-01-08"],
            {"2023-12-25": True, "2024-01-08": True},
        ),
        (
            ["2024-01-01", "2023-12-25", "2024-01-01"],
            {"2023-12-25": True, "2024-01-01": True},
        ),
        (["2025-01-01", "2025-01-02"], {"2025-01-01": True}),
        (
            ["2020-01-01", "2021-01-01", "2026-01-01"],
            {"2020-01-01": False, "2021-01-01": True},
        ),
        ([], {}),
    ],
)
def test_fetch_plan_uses_latest_valid_index(spark, listed, planned):
    # The invalid responses are synthetic.
    responses = [
        index(1, "lignite", ["2024-06-01"], fetched="2026-01-01"),
        index(2, "lignite", listed, fetched="2026-01-01"),
        index(3, "lignite", '{"timestamps":[1', fetched="2026-01-02"),
        index(4, "lignite", ["2024-07-01"], fetched="2026-01-03", status=503),
    ]
    indexes_df = chunks.get_latest_indexes(
        make_df(spark, schemas.CHUNK_INDEXES, responses)
    )
    plan = collect_sorted(
        chunks.build_fetch_plan(indexes_df, YEAR_2024), "chunk_ms", "for_export"
    )
    assert plan == [
        (to_epoch_millis(start), for_export) for start, for_export in planned.items()
    ]


def test_parsing_skips_malformed_items_and_drops_corrupt_payloads(spark, catalog):
    # Synthetic response bodies: one valid but with malformed items, the rest corrupt.
    valid_body = """{"series": [[1, 1.5], null, [2], [3, null], [4, 4, "extra"], ["5", 5], [6, "6"],
        [7.5, 7], [8, true], 9, "[10,10]", {"a": 1, "a": 2}, [11, 1e2], [9e99, 1], [12, 1e999],
        [99999999999999999, 1], [13, [1]]]}"""
    corrupt_bodies = [
        '{"series":[[20,1],[21,',
        '{"series":[[22,1]]',
        '{"series":[[23,1]]} x',
    ]
    corrupt_bodies += [
        '[{"series":[[24,1]]}]',
        "{'series':[[25,1]]}",
        '{"series":[[26,1]],"x":NaN}',
    ]
    rows = [
        payload(n, "lignite", "2024-01-01", body)
        for n, body in enumerate([valid_body, *corrupt_bodies])
    ]
    parsed_df = chunks.parse_payloads(make_df(spark, schemas.CHUNK_PAYLOADS, rows))
    items_df = chunks.explode_payload_items(parsed_df, series_by_filter(catalog))
    assert collect_sorted(items_df, "epoch_ms", "reading") == [
        (1, 1.5),
        (3, None),
        (4, 4.0),
        (11, 100.0),
    ]


@pytest.fixture
def fetched(spark, tmp_path) -> Delivery:
    first = "2023-12-31 23:45"
    second = "2024-01-01 00:00"
    delivery_dir = write_delivery(
        tmp_path / "delivery",
        chunk_indexes=[
            index(1, "day_ahead", [first, "2024-02-01", "2024-03-01"]),
            index(2, "day_ahead", None, status=None, region=2),
        ],
        chunk_payloads=[
            payload(
                1,
                "day_ahead",
                first,
                [(first, 1.0), (second, 2.0)],
                fetched="2024-01-02",
            ),
            payload(
                2,
                "day_ahead",
                first,
                [(first, 0.1), (second, None)],
                fetched="2024-01-03",
            ),
            payload(3, "day_ahead", "2024-02-01", "<html>", status=429),
            payload(4, "day_ahead", first, [(first, 9.0)], region=3),
        ],
    )
    return Delivery(spark, delivery_dir)


def test_ingest_partitions_by_type_and_year_and_reports_skip_counts(
    spark, fetched, tmp_path
):
    lake = Lake(spark, f"{tmp_path}/lake")
    skip_counts = ingest(fetched, lake, "price")
    assert collect_sorted(lake.readings("price"), "reading") == [(0.1,), (2.0,)]
    files = (tmp_path / "lake/price").glob("type=day_ahead/year=*/*.snappy.parquet")
    assert sorted(file.parent.name for file in files) == ["year=2023", "year=2024"]
    assert skip_counts == {"http_error": 1, "never_fetched": 1, "no_usable_index": 2}
    assert collect_sorted(lake.readings("price", year=2024), "reading") == [(2.0,)]

    counts_before = row_counts_by_file(tmp_path / "lake/price")
    ingest(fetched, lake, "price")
    assert row_counts_by_file(tmp_path / "lake/price") == counts_before
    assert spark.read.parquet(f"{tmp_path}/lake/price").count() == 2


def test_rejects_json_with_trailing_content_and_mistyped_items(spark, tmp_path):
    # Synthetic, deliberately corrupt response bodies.
    days = [f"2024-01-{day:02}" for day in range(1, 7)]
    suffixes = [',"x":1', '],"x":[1', ',{"series":[]}', "]}", ","]
    corrupt_bodies = [
        f'{{"series":[[{to_epoch_millis(day)},1]]}}{suffix}'
        for day, suffix in zip(days, suffixes)
    ]
    epoch_ms = to_epoch_millis(days[-1])
    items = f'"\\u005b{epoch_ms},9]", [{epoch_ms}.0,2], [{epoch_ms / 1e12}e12,3], [{epoch_ms + 1},4,"\\"["]'
    bodies = zip(days, [*corrupt_bodies, f'{{"series":[{items}]}}'])
    delivery_dir = write_delivery(
        tmp_path,
        chunk_indexes=[
            index(1, "day_ahead", days),
            index(
                2,
                "day_ahead",
                '{"timestamps":[1704067200000]},"x":1',
                fetched="2026-02-01",
            ),
        ],
        chunk_payloads=[
            payload(n, "day_ahead", *body) for n, body in enumerate(bodies)
        ],
    )
    assert queries.chunk_fetch_plan(spark, delivery_dir).count() == len(days)
    assert collect_sorted(
        queries.ingest_prices_to_lake(spark, delivery_dir), "reading"
    ) == [(4.0,)]
    assert collect_sorted(
        queries.api_prices_export(spark, delivery_dir), "epoch_ms"
    ) == [(epoch_ms + 1,)]
    missing_chunks = collect_sorted(
        dq_missing_chunks(spark, delivery_dir), "chunk_ms", "reason"
    )
    assert missing_chunks == [(to_epoch_millis(day), "bad_body") for day in days[:-1]]


def test_publish_upserts_readings_and_rewrites_only_changed_partitions(
    spark, catalog, tmp_path
):
    def publish(*rows):
        return publish_readings(
            make_df(spark, schemas.LAKE_READINGS, rows), catalog, str(tmp_path)
        )

    initial_rows = [
        reading("lignite", f"{year}-05-01", 1.0, written="2025-01-01")
        for year in (2023, 2024)
    ]
    invalid_rows = [reading("lignite", None, 1.0), reading("tide", "2024-05-01", 1.0)]
    assert publish(*initial_rows, *invalid_rows) == {
        "no_timestamp": 1,
        "unknown_series": 1,
    }
    counts_before = row_counts_by_file(tmp_path)
    publish(reading("lignite", "2024-05-01", None), *initial_rows)
    assert count_rows_written_since(counts_before, tmp_path) == {
        "generation/type=lignite/year=2024": 1
    }
    published = collect_sorted(
        read_published(spark, str(tmp_path)), "year", "dataset", "reading"
    )
    assert published == [(2023, "generation", 1.0), (2024, "generation", None)]


def test_export_uses_latest_fetch_of_each_chunk(fetched, tmp_path):
    exported_df = export_prices(fetched, f"{tmp_path}/export")
    assert collect_sorted(exported_df, "timestamp_utc", "price_eur_mwh") == [
        (at("2023-12-31 23:45"), 0.1),
        (at("2024-01-01 00:00"), None),
    ]


def test_export_files_have_header_and_are_sorted_by_region_and_time(
    spark, awkward, tmp_path
):
    exported_df = export_prices(Delivery(spark, awkward), f"{tmp_path}/export")
    files = sorted((tmp_path / "export").glob("*.csv"))
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    sort_keys = [(int(row["region_id"]), row["timestamp_utc"]) for row in rows]
    assert sort_keys == sorted(sort_keys)
    assert list(rows[0]) == exported_df.columns


def test_load_overwrites_year_only_in_regions_with_readings(spark, catalog, tmp_path):
    raw_zone = RawZone(spark, str(tmp_path))
    table = raw_zone.table(schemas.RAW_GENERATION)
    other_year_rows = [generation("2023-12-31 23:45", 1.0)] * 2
    same_year_rows = [
        generation("2024-07-01", 2.0),
        generation("2024-07-01", 3.0, region=2),
    ]
    table.replace(
        make_df(spark, schemas.RAW_GENERATION, other_year_rows + same_year_rows)
    )
    counts_before = row_counts_by_file(tmp_path)
    readings = [
        reading("lignite", "2024-12-31 23:45", 4.0),
        reading("lignite", "2023-06-01", 5.0),
        reading("nuclear", "2024-06-01", None, region=2),
    ]
    readings_df = make_df(spark, schemas.LAKE_READINGS, readings)
    load_years(readings_df, catalog, raw_zone, "generation", 2024)
    assert collect_sorted(table.read(), "value_mwh", "category", "date_string") == [
        (1.0, "renewable", None),
        (1.0, "renewable", None),
        (3.0, "renewable", None),
        (4.0, "fossil", "2025-01-01"),
    ]
    assert count_rows_written_since(counts_before, tmp_path) == {
        f"{schemas.RAW_GENERATION}/part_day=2024-07-01": 1,
        f"{schemas.RAW_GENERATION}/part_day=2024-12-31": 1,
    }
    version = table.version()
    load_years(readings_df, catalog, raw_zone, "generation", 2024)
    assert table.version() == version


def test_load_is_idempotent_across_reruns_and_interruptions(
    spark, awkward, catalog, tmp_path, stop_before_publishing
):
    delivery = Delivery(spark, awkward)
    raw_zone = RawZone(spark, str(tmp_path))
    table = raw_zone.table(schemas.RAW_CONSUMPTION)
    readings_df = delivery.read(schemas.LAKE_READINGS)
    table.replace(delivery.read(schemas.RAW_CONSUMPTION))
    load_years(readings_df, catalog, raw_zone, "consumption", 2025)
    stop_before_publishing(schemas.RAW_CONSUMPTION)
    with pytest.raises(InterruptedError):
        load_years(readings_df, catalog, raw_zone, "consumption")
    load_years(readings_df, catalog, raw_zone, "consumption")
    assert_matches_sql(
        table.read().drop("loaded_at"), "load_consumption_years", awkward
    )


def test_quality_gates_split_readings_into_loaded_and_quarantined(
    spark, catalog, tmp_path
):
    cases = [
        (reading("lignite", None, 1.0), "no_timestamp", False),
        (reading("Lignite", "2024-01-01 12:00", 2.0), "unknown_series", False),
        (
            reading("lignite", "2024-01-01 12:00", 3.0, written="2025-01-01"),
            "repeat",
            False,
        ),
        (reading("lignite", "2024-01-01 12:00", None), "loaded", False),
        (reading("lignite", "2024-03-01 22:00", -9.0), "negative_total", True),
        (reading("photovoltaics", "2024-03-01 22:00", 4.0), "solar_at_night", False),
        (reading("photovoltaics", "2024-03-02 05:00", 5.0), "loaded", True),
        (reading("grid_load", "2024-03-01 23:45", 0.0), "load_not_positive", False),
        (reading("grid_load", "2024-03-02 00:00", 6.0), "loaded", False),
        *[(reading("grid_load", "2024-03-02 00:00", 6.0), "repeat", False)] * 30,
    ]
    readings_df = make_df(spark, schemas.LAKE_READINGS, [row for row, _, _ in cases])
    validate_and_load(readings_df, catalog, str(tmp_path))
    expected = Counter(
        (row[-1], outcome, after_gap) for row, outcome, after_gap in cases
    )
    loaded, quarantined = (
        collect_sorted(
            Table(spark, f"{tmp_path}/{name}").read(), "reading", "outcome", "after_gap"
        )
        for name in ("loaded", "quarantine")
    )
    assert Counter(loaded + quarantined) == expected
    assert set(loaded) == {row for row in expected if row[1] == "loaded"}


def test_night_window_is_configurable(spark, catalog):
    rows = [
        reading("photovoltaics", f"2024-06-01 {hour:02}:00", 1.0)
        for hour in (0, 1, 3, 23)
    ]
    checked_df = apply_quality_gates(
        make_df(spark, schemas.LAKE_READINGS, rows), catalog, Night(1, 3)
    )
    quarantined_df = checked_df.filter("outcome = 'solar_at_night'")
    assert collect_sorted(quarantined_df, "reading_utc") == [(at("2024-06-01 01:00"),)]
