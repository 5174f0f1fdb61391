"""Command-line interface, run with ``python -m wattline <command>`` or ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from wattline.ingest.exports import export_generation, export_prices
from wattline.ingest.gates import Night, validate_and_load
from wattline.ingest.lake import Lake, ingest
from wattline.ingest.load import RAW_TABLE_BY_DATASET, RawZone, load_years
from wattline.ingest.publish import publish_readings
from wattline.market import DATASETS, GENERATION, INGEST_PERIOD, PRICE, Period
from wattline.market_files.backfill import backfill_generation
from wattline.market_files.cleaning import clean_files
from wattline.market_files.lines import CsvFormat, MarketFiles
from wattline.plans.backfill import backfill
from wattline.plans.daily import append_fetched
from wattline.plans.nightly import (
    build_models,
    build_warehouse,
    refresh_staging,
    refresh_warehouse,
)
from wattline.quality.declared import describe_failures, run_declared_tests
from wattline.registry import PACKAGES, get_all_queries, get_package_queries
from wattline.session import build_session
from wattline.sources import imports, schemas
from wattline.sources.delivery import Delivery
from wattline.sources.layout import DEFAULT_GRAIN, GRAINS
from wattline.sources.tables import Table
from wattline.streaming.jobs import STREAMS, start_stream
from wattline.warehouse.incremental import update_energy_mix
from wattline.warehouse.models import MODELS, Warehouse

Arguments = argparse.Namespace


def _get_delivery(args: Arguments) -> Delivery:
    return Delivery(build_session(), args.delivery)


def _get_period(args: Arguments) -> Period:
    return Period(args.start, args.end)


def _get_raw_source(args: Arguments) -> RawZone | Delivery:
    """Resolve ``--raw`` to a raw zone written by ``load``, falling back to a delivery."""
    raw_zone = RawZone(build_session(), args.raw)
    return (
        raw_zone
        if raw_zone.table(schemas.RAW_GENERATION).exists()
        else Delivery(raw_zone.spark, args.raw)
    )


def _get_warehouse(args: Arguments) -> Warehouse:
    return Warehouse(build_session(), args.output, args.grain)


def _files(args: Arguments) -> MarketFiles:
    csv_format = CsvFormat(
        args.separator, args.date_format, args.time_zone, args.interval
    )
    return MarketFiles.delivered(_get_delivery(args), csv_format)


def _import_csv(args: Arguments) -> None:
    """Add downloaded CSV files to a delivery."""
    delivery = _get_delivery(args)
    csv_options = args.decimal_mark, args.home_zone, args.separator
    lines = imports.read_csv_files(
        delivery, args.files, args.region, args.dataset, *csv_options
    )
    imports.append_to_delivery(delivery, schemas.EXPORT_LINES, lines)


def _import_responses(args: Arguments) -> None:
    """Add saved index and chunk responses from the market API to a delivery."""
    delivery = _get_delivery(args)
    readers = {
        schemas.CHUNK_INDEXES: imports.read_index_files,
        schemas.CHUNK_PAYLOADS: imports.read_payload_files,
    }
    for table_name, reader in readers.items():
        imports.append_to_delivery(
            delivery, table_name, reader(delivery, args.files, args.region)
        )


def _import_series(args: Arguments) -> None:
    """Add per-series, per-year Parquet files to a delivery."""
    delivery = _get_delivery(args)
    delivery.spark.conf.set(imports.NANOSECONDS_SETTING, args.nanoseconds)
    readings = imports.read_series_files(
        delivery.spark, args.files, args.region, args.nanoseconds
    )
    imports.append_to_delivery(delivery, schemas.LAKE_READINGS, readings)


def _import_catalog(args: Arguments) -> None:
    """Add the market API's sixteen series to a delivery's catalog."""
    delivery = _get_delivery(args)
    catalog = imports.published_catalog(delivery.spark)
    imports.append_to_delivery(delivery, schemas.SERIES_CATALOG, catalog)


def _import_raw(args: Arguments) -> None:
    """Seed the raw tables in --output from a delivery, for later loads to update."""
    delivery = _get_delivery(args)
    for dataset in args.datasets:
        RawZone(delivery.spark, args.output).start_from(
            delivery, RAW_TABLE_BY_DATASET[dataset]
        )


def _ingest(args: Arguments) -> None:
    """Merge the fetched chunks for a period into the lake."""
    delivery = _get_delivery(args)
    for dataset in args.datasets:
        ingest(delivery, Lake(delivery.spark, args.output), dataset, _get_period(args))


def _load(args: Arguments) -> None:
    """Load lake readings into the raw tables, overwriting the years they cover."""
    delivery = _get_delivery(args)
    spark = delivery.spark
    catalog = delivery.read(schemas.SERIES_CATALOG)
    if args.lake:
        readings = Lake(spark, args.lake).readings(*args.datasets, year=args.year)
    else:
        readings = delivery.read(schemas.LAKE_READINGS)
    if args.gates:
        readings, _ = validate_and_load(
            readings, catalog, args.gates, Night(*args.night)
        )
    for dataset in args.datasets:
        load_years(readings, catalog, RawZone(spark, args.output), dataset, args.year)


def _backfill(args: Arguments) -> None:
    """Run ingest, load, staging and the hourly balance for a period."""
    backfill(_get_delivery(args), args.output, _get_period(args), args.grain)


def _append(args: Arguments) -> None:
    """Ingest a period and append readings that are missing from the raw tables."""
    append_fetched(_get_delivery(args), args.output, _get_period(args))


def _publish(args: Arguments) -> None:
    """Merge a delivery's lake readings into plain folders partitioned by dataset, type and year."""
    read = _get_delivery(args).read
    publish_readings(
        read(schemas.LAKE_READINGS), read(schemas.SERIES_CATALOG), args.output
    )


def _export(args: Arguments) -> None:
    """Export generation or prices from the fetched chunks to a new folder of CSV files."""
    export = export_generation if args.dataset == GENERATION else export_prices
    export(_get_delivery(args), args.output, _get_period(args))


def _clean_csv(args: Arguments) -> None:
    """Parse a delivery's CSV lines into typed tables and report data quality issues."""
    files = _files(args)
    for dataset in args.datasets:
        clean_files(files, dataset, args.output)


def _backfill_csv(args: Arguments) -> None:
    """Backfill the raw table in --output with missing generation readings from CSV files."""
    delivery = _get_delivery(args)
    raw_zone = RawZone(delivery.spark, args.output)
    catalog = delivery.read(schemas.SERIES_CATALOG)
    files = _files(args)
    candidates_path = f"{args.output}/backfill"
    print(
        f"appended {backfill_generation(files, catalog, raw_zone, candidates_path).count()} rows"
    )


def _build(args: Arguments) -> None:
    """Rebuild and test the warehouse or selected --models; models in --reuse are not rebuilt."""
    warehouse = _get_warehouse(args)
    inputs = _get_raw_source(args).raw_tables() | {
        name: warehouse.read(name) for name in args.reuse
    }
    if args.models:
        build_models(warehouse, inputs, args.models)
    else:
        build_warehouse(warehouse, inputs).show(len(MODELS), truncate=False)


def _refresh(args: Arguments) -> None:
    """Update the three staging tables and the mix mart incrementally."""
    warehouse = _get_warehouse(args)
    raw_tables = _get_raw_source(args).raw_tables()
    refresh_staging(warehouse, raw_tables, args.days, args.since, args.full_refresh)
    update_energy_mix(warehouse, raw_tables, args.since, args.full_refresh)


def _nightly(args: Arguments) -> None:
    """Update the three staging tables incrementally, then rebuild all marts and reports."""
    refresh_warehouse(
        _get_warehouse(args), _get_raw_source(args).raw_tables(), args.days, args.since
    )


def _test(args: Arguments) -> int:
    """Run all declared tests; the exit status is 1 if any of them fails."""
    failures = describe_failures(run_declared_tests(_get_raw_source(args).raw_tables()))
    print("\n".join(failures) or "all declared tests passed")
    return 1 if failures else 0


def _stream(args: Arguments) -> None:
    """Run a streaming job that updates a table as files arrive in a delivery."""
    stream = start_stream(
        args.table, _get_delivery(args), args.output, args.every, args.grain
    )
    stream.awaitTermination()


def _query(args: Arguments) -> None:
    """Run a query by name and write the result to a table or show its first rows."""
    spark = build_session()
    result_df = get_all_queries()[args.name](spark, args.delivery)
    if args.output:
        Table(spark, args.output).overwrite(result_df)
    else:
        result_df.show(truncate=False)


def _list(args: Arguments) -> None:
    """List the available queries and their descriptions."""
    for package in PACKAGES:
        print(f"{package}:")
        for name, query in get_package_queries(package).items():
            print(f"  {name}: {inspect.getdoc(query)}")


def _compact(args: Arguments) -> None:
    """Compact a stored table into fewer, larger files."""
    Table(build_session(), args.table).compact()


_SHARED_OPTIONS = {
    "delivery": {"required": True, "help": "folder of delivered tables"},
    "raw": {
        "required": True,
        "help": "folder with the raw tables: a delivery, or output of load",
    },
    "output": {"required": True, "help": "folder to write to"},
    "files": {"required": True, "help": "folder or pattern of the files to import"},
    "region": {
        "required": True,
        "type": int,
        "help": "market region that the files belong to",
    },
    "datasets": {"nargs": "+", "choices": DATASETS, "default": DATASETS},
    "start": {
        "type": date.fromisoformat,
        "default": INGEST_PERIOD.start,
        "help": "from 00:00 UTC",
    },
    "end": {
        "type": date.fromisoformat,
        "default": INGEST_PERIOD.end,
        "help": "through 00:00 UTC",
    },
    "grain": {
        "choices": GRAINS,
        "default": DEFAULT_GRAIN,
        "help": "partitions of new tables",
    },
    "days": {"type": int, "default": 7, "help": "stored days of staging to recompute"},
    "since": {
        "type": datetime.fromisoformat,
        "help": "UTC time of the last run, to read less",
    },
    "separator": {
        "default": CsvFormat.separator,
        "help": "what parts the fields of CSV lines",
    },
    "date-format": {
        "help": "Spark pattern of the times in CSV lines, if not the portal's"
    },
    "time-zone": {"default": CsvFormat.zone, "help": "zone of the times in CSV lines"},
    "interval": {
        "type": int,
        "default": CsvFormat.interval_minutes,
        "help": "minutes per line",
    },
}
_CSV_OPTIONS = ("separator", "date-format", "time-zone", "interval")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattline", description="Electricity-market analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Arguments], int | None], *shared_options: str
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in shared_options:
            subparser.add_argument(f"--{option}", **_SHARED_OPTIONS[option])
        return subparser.add_argument

    add_arg = add_command(
        "import-csv", _import_csv, "files", "region", "delivery", "separator"
    )
    add_arg("--dataset", required=True, choices=DATASETS)
    add_arg("--decimal-mark", choices=[".", ","], default=".")
    add_arg("--home-zone", help="heading of the region's own price in price files")
    add_command("import-responses", _import_responses, "files", "region", "delivery")
    add_arg = add_command(
        "import-series", _import_series, "files", "region", "delivery"
    )
    add_arg(
        "--nanoseconds",
        action="store_true",
        help="the files hold times as pandas writes them",
    )
    add_command("import-catalog", _import_catalog, "delivery")
    add_command("import-raw", _import_raw, "delivery", "output", "datasets")

    add_command("ingest", _ingest, "delivery", "output", "datasets", "start", "end")
    add_arg = add_command("load", _load, "delivery", "output", "datasets")
    add_arg(
        "--lake",
        help="output of ingest; by default the delivery's lake_readings are loaded",
    )
    add_arg("--year", type=int, help="load only this UTC year")
    add_arg(
        "--gates",
        metavar="FOLDER",
        help="apply the quality gates, and write their tables",
    )
    add_arg(
        "--night",
        type=int,
        nargs=2,
        default=(),
        metavar="HOUR",
        help="UTC hours without sun",
    )
    add_command("backfill", _backfill, "delivery", "output", "start", "end", "grain")
    add_command("append", _append, "delivery", "output", "start", "end")
    add_command("publish", _publish, "delivery", "output")
    add_arg = add_command("export", _export, "delivery", "output", "start", "end")
    add_arg("--dataset", required=True, choices=[GENERATION, PRICE])
    add_command(
        "clean-csv", _clean_csv, "delivery", "output", "datasets", *_CSV_OPTIONS
    )
    add_command("backfill-csv", _backfill_csv, "delivery", "output", *_CSV_OPTIONS)

    add_arg = add_command("build", _build, "raw", "output", "grain")
    add_arg("--models", nargs="+", choices=list(MODELS), metavar="MODEL")
    add_arg("--reuse", nargs="+", choices=list(MODELS), metavar="MODEL", default=())
    add_arg = add_command(
        "refresh", _refresh, "raw", "output", "grain", "days", "since"
    )
    add_arg(
        "--full-refresh", action="store_true", help="rebuild these tables from scratch"
    )
    add_command("nightly", _nightly, "raw", "output", "grain", "days", "since")
    add_command("test", _test, "raw")
    add_arg = add_command("stream", _stream, "delivery", "output", "grain")
    add_arg("table", choices=list(STREAMS))
    add_arg("--every", help='keep running at this interval, such as "5 minutes"')

    add_arg = add_command("query", _query, "delivery")
    add_arg("name", choices=list(get_all_queries()), metavar="name")
    add_arg("--output", help="table to store the rows in")
    add_command("list", _list)
    add_arg = add_command("compact", _compact)
    add_arg("table", help="path of a stored table")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wattline").setLevel(logging.INFO)
    return args.run(args) or 0
