"""End-to-end CLI tests, from source files to stored tables. All file contents are synthetic."""

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.build import (
    at,
    generation,
    to_epoch_millis,
    price,
    collect_sorted,
    write_delivery,
)
from wattline.cli import main
from wattline.sources import imports, schemas
from wattline.sources.delivery import Delivery
from wattline.sources.tables import Table

NOON = "2024-06-01 10:00"


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command, expanding ``@`` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda table, *columns: collect_sorted(
        Table(spark, f"{tmp_path}/{table}").read(), *columns
    )


def test_pipeline_builds_warehouse_from_saved_responses(run, stored, tmp_path):
    for filter_id, value in ((4067, 30.0), (410, 20.0), (4169, -5.0)):
        response_dir = tmp_path / "saved" / str(filter_id)
        response_dir.mkdir(parents=True)
        (response_dir / "index_quarterhour.json").write_text(
            json.dumps({"timestamps": [to_epoch_millis(NOON)]})
        )
        body = json.dumps({"series": [[to_epoch_millis(NOON), value]]}, indent=1)
        (
            response_dir / f"{filter_id}_quarterhour_{to_epoch_millis(NOON)}.json"
        ).write_text(body)
    commands = [
        "import-catalog --delivery @in",
        "import-responses --files @saved --region 1 --delivery @in",
        "ingest --delivery @in --output @lake --start 2024-01-01 --end 2025-01-01",
        "load --delivery @in --lake @lake --gates @gates --night 23 3 --year 2024 --output @raw",
        "test --raw @raw",
        "build --raw @raw --output @warehouse --models rpt_daily_summary",
        "refresh --raw @raw --output @warehouse",
        "export --delivery @in --dataset generation --output @export",
        "compact @warehouse/mart_energy_mix",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)
    assert stored("warehouse/rpt_daily_summary", "avg_supply_ratio") == [(1.5,)]
    assert stored("warehouse/mart_energy_mix", "generation_revenue_eur") == [(-150.0,)]
    assert (tmp_path / "warehouse/mart_energy_mix/part_month=2024-06-01").is_dir()


def test_pipeline_builds_typed_tables_from_csv_files(run, stored, tmp_path):
    line = "Jun 1, 2024 12:00 PM;Jun 1, 2024 12:15 PM;1.234,5;7"
    header = "\ufeffStart;End;Upper/Lower (A) [€];Far [€]"
    (tmp_path / "prices.csv").write_text(f"{header}\r\n{line}\r\n")
    (tmp_path / "output.csv").write_text(f"Start;End;Lignite [MWh];Tidal [MWh]\n{line}")
    common_args = [
        "--region",
        "1",
        "--decimal-mark",
        ",",
        "--delivery",
        f"{tmp_path}/in",
    ]
    for name, dataset in (
        ("prices", "price"),
        ("prices", "price"),
        ("output", "generation"),
    ):
        source_args = ["--files", f"{tmp_path}/{name}.csv", "--dataset", dataset]
        main(
            ["import-csv", *source_args, *common_args, "--home-zone", "Upper/Lower (A)"]
        )
    run("clean-csv --delivery @in --datasets price --output @clean")
    prices = stored("clean/price/clean", "zone", "price_eur_mwh")
    assert prices == [("far", 7.0), ("home_zone", 1234.5)]
    run("import-catalog --delivery @in")
    run("backfill-csv --delivery @in --output @raw")
    appended = stored(f"raw/{schemas.RAW_GENERATION}", "timestamp_utc", "value_mwh")
    assert appended == [(at(NOON), 1234.5)]


def test_hourly_csv_in_custom_time_zone_reports_no_false_gaps(run, stored, tmp_path):
    starts = ["02:00", "03:00", "03:00", "04:00", "06:00"]
    lines = [f"27.10.2024_{start}|?|{n}" for n, start in enumerate(starts)]
    (tmp_path / "hourly.csv").write_text(
        "\n".join(["Start|End|Price [EUR/MWh]", *lines])
    )
    run(
        "import-csv --files @hourly.csv --dataset price --region 1 --separator | --delivery @in"
    )
    run(
        "clean-csv --delivery @in --datasets price --output @clean --separator |"
        " --date-format dd.MM.yyyy_HH:mm --time-zone Europe/Helsinki --interval 60"
    )
    hours = [
        start.hour for _, start in stored("clean/price/clean", "line_no", "start_utc")
    ]
    assert hours == [23, 0, 1, 2, 4]
    steps = stored("clean/price/irregular_steps", "line_no", "kind")
    assert steps == [(4, "clock_change"), (6, "gap")]


def test_file_ids_are_unique_and_stable_for_same_modification_time(spark, tmp_path):
    def make_file_ids(count: int):
        files_df = spark.range(count).selectExpr(
            "1L AS region_id",
            "concat('file-', id) AS source_path",
            "1000000L AS modified_ms",
        )
        return imports.with_file_ids(Delivery(spark, str(tmp_path)), files_df)

    first_df = make_file_ids(1_000)
    second_df = make_file_ids(300_000)
    assert (
        second_df.count() == second_df.select("file_id").distinct().count() == 300_000
    )
    assert first_df.exceptAll(second_df).isEmpty()


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    for age, name in enumerate(("newer", "older")):
        file = tmp_path / f"{name}.csv"
        file.write_text(
            "".join(f"{name} {n}\n" if n % 50 else "\n" for n in range(1, 1_001))
        )
        os.utime(file, (1e9 - age, 1e9 - age))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1_000)
    delivery = Delivery(session, f"{tmp_path}/in")
    lines = collect_sorted(
        imports.read_csv_files(delivery, f"{tmp_path}/*.csv", 1, "price")
    )
    assert [(line[1], line[-1]) for line in lines] == [
        (n, f"{name} {n}" if n % 50 else "")
        for name in ("older", "newer")
        for n in range(1, 1_001)
    ]


@pytest.mark.parametrize(("unit", "option"), [("ns", "--nanoseconds"), ("us", "")])
def test_import_series_converts_parquet_to_lake_readings(
    spark, run, tmp_path, unit, option
):
    columns = {
        "generation/type=lignite": "lignite",
        "price/type=day_ahead": "price_eur_mwh",
    }
    for path, column in columns.items():
        partition_dir = tmp_path / "series" / path / "year=2024"
        partition_dir.mkdir(parents=True)
        timestamps = pa.array([at(NOON)], pa.timestamp(unit, "UTC"))
        pq.write_table(
            pa.table({"datetime": timestamps, column: [2.5]}),
            partition_dir / "data.parquet",
        )
    run(f"import-series --files @series --region 3 --delivery @in {option}")
    readings_df = Delivery(spark, f"{tmp_path}/in").read(schemas.LAKE_READINGS)
    assert collect_sorted(
        readings_df, "series_name", "region_id", "reading_utc", "reading"
    ) == [
        ("day_ahead", 3, at(NOON), 2.5),
        ("lignite", 3, at(NOON), 2.5),
    ]


def test_failed_data_tests_are_all_reported_with_nonzero_exit_code(
    run, tmp_path, capsys
):
    write_delivery(
        tmp_path / "in",
        electricity_generation=[generation(NOON, 1.0)] * 3,
        electricity_prices=[price(NOON, None)],
    )
    assert run("test --raw @in") == 1
    assert capsys.readouterr().out.splitlines() == [
        "not_null(price_eur_mwh) on electricity_prices: 1 failures",
        "unique(region_id,timestamp_utc,energy_type) on stg_generation: 1 failures",
    ]


def test_build_can_reuse_materialized_models(run, stored, tmp_path):
    write_delivery(
        tmp_path / "old", electricity_generation=[generation(NOON, 1.0, "biomass")]
    )
    write_delivery(
        tmp_path / "new", electricity_generation=[generation(NOON, 1.0, "hydropower")]
    )
    run("import-raw --delivery @old --output @raw")
    run("build --raw @raw --output @warehouse --models stg_generation")
    run(
        "build --raw @new --output @warehouse --models dim_energy_types --reuse stg_generation"
    )
    assert stored("warehouse/dim_energy_types", "energy_type") == [("biomass",)]


def test_queries_and_streams_run_by_name(run, stored, tmp_path, capsys):
    write_delivery(tmp_path / "in", electricity_prices=[price(NOON, -500.0)])
    run("query negative_price_episodes --delivery @in --output @episodes")
    assert stored("episodes", "intervals", "min_price") == [(1, -500.0)]
    run("stream price_alerts --delivery @in --output @live")
    assert stored("live/price_alerts", "kind") == [("extreme_negative",)]
    run("list")
    assert "negative_price_episodes: Runs of consecutive" in capsys.readouterr().out
