import pytest

from tests.build import at, make_export_rows, make_df, generation, collect_sorted
from wattline.ingest.load import RawZone
from wattline.market_files.backfill import backfill_generation
from wattline.market_files.cleaning import clean_files
from wattline.market_files.frame import market_frame
from wattline.market_files.lines import MarketFiles, irregular_steps
from wattline.sources import schemas
from wattline.sources.imports import PUBLISHED_SERIES
from wattline.sources.tables import Table

NOON = "Jun 1, 2024 12:00 PM;Jun 1, 2024 12:15 PM"


def make_market_files(spark, *files) -> MarketFiles:
    lines = [line for file in files for line in file]
    return MarketFiles(make_df(spark, schemas.EXPORT_LINES, lines))


def make_night_price_rows(
    day: str, times: list[str], file_id: int = 1, first_line: int = 2
):
    lines = [f"{day} {time} AM" for time in times]
    return make_export_rows(file_id, "price", lines, first_line=first_line)


def utc_times(files: MarketFiles) -> list[str]:
    rows = collect_sorted(files.with_times(), "file_id", "line_no", "start_utc")
    return [f"{start_utc:%H:%M}" for _, _, start_utc in rows]


def test_ambiguous_dst_hour_is_resolved_by_line_order_per_file(spark):
    repeated_hour_rows = make_night_price_rows(
        "Oct 29, 2023", ["1:45", "2:00", "2:45", "2:00", "2:45", "3:00"]
    )
    single_hour_rows = make_night_price_rows(
        "Oct 29, 2023", ["2:30"], file_id=2, first_line=99
    )
    expected = ["23:45", "00:00", "00:45", "01:00", "01:45", "02:00", "00:30"]
    assert (
        utc_times(make_market_files(spark, repeated_hour_rows, single_hour_rows))
        == expected
    )


def test_dst_fall_back_is_detected_at_minute_resolution(spark):
    minutes = [f"2:{minute:02}" for minute in range(60)]
    times = utc_times(
        make_market_files(spark, make_night_price_rows("Oct 29, 2023", minutes * 3))
    )
    assert [time[:2] for time in times] == ["00"] * 60 + ["01"] * 120


def test_nonexistent_local_times_map_to_dst_transition(spark):
    files = make_market_files(
        spark, make_night_price_rows("Mar 26, 2023", ["1:45", "2:15", "3:00", "3:15"])
    )
    assert utc_times(files) == ["00:45", "01:00", "01:00", "01:15"]


def test_complete_files_report_only_dst_transitions(spark):
    autumn_rows = make_night_price_rows(
        "Oct 29, 2023", ["2:30", "2:45", "2:00", "2:15"], first_line=49_998
    )
    spring_rows = make_night_price_rows(
        "Mar 26, 2023", ["1:30", "1:45", "3:00"], file_id=2
    )
    steps_df = irregular_steps(
        make_market_files(spark, autumn_rows, spring_rows).readable()
    )
    actual = collect_sorted(steps_df, "local_step_minutes", "kind")
    assert actual == [(-45, "clock_change"), (75, "clock_change")]


def test_cleaning_quarantines_unparseable_lines_and_reports_irregular_steps(
    spark, tmp_path
):
    header = "Start date;End date;RESIDUAL LOAD [MWh];Grid load [MWh];grid-load [MWh]"
    lines = [header, f"{NOON};-1.000,5;7;8", "made-up remark", "Jun 1, 2024 1:00 PM;;-"]
    files = make_market_files(
        spark, make_export_rows(1, "consumption", lines, mark=",")
    )
    cleaned = clean_files(files, "consumption", str(tmp_path))
    assert collect_sorted(cleaned.rows, "start_utc", "grid_load", "residual_load") == [
        (at("2024-06-01 10:00"), 7.0, -1000.5),
        (at("2024-06-01 11:00"), None, None),
    ]
    assert (cleaned.unreadable_lines, cleaned.irregular_steps) == (1, 1)
    quarantined_df = Table(spark, f"{tmp_path}/consumption/unreadable_lines").read()
    assert collect_sorted(quarantined_df, "line_no", "line_text") == [
        (3, "made-up remark")
    ]


def test_latest_file_containing_zone_takes_precedence_even_with_nulls(spark):
    header = "s;e;Wind onshore;Wind offshore;Photovoltaics;Lignite"
    files = make_market_files(
        spark,
        make_export_rows(1, "generation", [header, f"{NOON};1;1;1;1"]),
        make_export_rows(2, "generation", [header, f"{NOON};60;40;50;-"]),
        make_export_rows(
            3, "consumption", ["s;e;Grid load;Residual load", f"{NOON};100;-45"]
        ),
        make_export_rows(4, "price", ["s;e;Home/Zone", f"{NOON};-3"]),
        make_export_rows(5, "price", ["s;e;Elsewhere", f"{NOON};99"]),
    )
    columns = ("lignite", "price_eur_mwh", "re_share", "residual_error", "is_surplus")
    assert collect_sorted(market_frame(files), *columns) == [
        (None, -3.0, 1.5, 5.0, True)
    ]


def test_backfill_appends_each_missing_reading_once(
    spark, tmp_path, stop_before_publishing
):
    raw_zone = RawZone(spark, f"{tmp_path}/raw")
    existing_rows = [generation("2024-06-01 10:00", None, "lignite", "fossil")]
    raw_zone.table(schemas.RAW_GENERATION).replace(
        make_df(spark, schemas.RAW_GENERATION, existing_rows)
    )
    lines = ["s;e;Lignite;Nuclear;Biomass", f"{NOON};5;0;-"]
    files = make_market_files(spark, make_export_rows(1, "generation", lines))
    catalog_df = make_df(spark, schemas.SERIES_CATALOG, PUBLISHED_SERIES)

    def run_backfill():
        appended_df = backfill_generation(
            files, catalog_df, raw_zone, f"{tmp_path}/backfill"
        )
        return collect_sorted(appended_df, "energy_type", "value_mwh", "category")

    stop_before_publishing(schemas.RAW_GENERATION)
    with pytest.raises(InterruptedError):
        run_backfill()
    assert run_backfill() == [("nuclear", 0.0, "other")]
    assert run_backfill() == []
    stored_rows = collect_sorted(
        raw_zone.table(schemas.RAW_GENERATION).read(), "energy_type", "value_mwh"
    )
    assert stored_rows == [("lignite", None), ("nuclear", 0.0)]
