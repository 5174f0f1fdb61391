"""Helpers for building small test inputs. All rows created with them are synthetic."""

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wattline.market import STEP
from wattline.sources.imports import PUBLISHED_SERIES
from wattline.sources.schemas import SCHEMAS, SERIES_CATALOG

FILTER_IDS = {name: filter_id for filter_id, _, name, _ in PUBLISHED_SERIES}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(moment: str | datetime) -> datetime:
    return datetime.fromisoformat(moment) if isinstance(moment, str) else moment


def to_epoch_millis(moment: str | datetime) -> int:
    return (at(moment) - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def quarter_hour_range(start: str | datetime, periods: int) -> list[datetime]:
    return [at(start) + i * STEP for i in range(periods)]


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    column_names = [name for name, _ in fields]
    records = [dict(zip(column_names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame; ``schema`` is a DDL string or the name of a source table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def add_delivery_file(folder: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Atomically add a Parquet file to a table in a delivery directory."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[table_name], rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_delivery(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write a delivery with the given tables and the published catalog; other tables are empty."""
    tables = {SERIES_CATALOG: PUBLISHED_SERIES, **tables}
    for table_name in SCHEMAS:
        add_delivery_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def generation(
    moment,
    value,
    energy_type="wind_onshore",
    category="renewable",
    region=1,
    loaded=None,
):
    return (
        region,
        at(moment),
        energy_type,
        value,
        category,
        None,
        at(loaded or moment),
    )


def consumption(moment, load, residual=None, region=1, loaded=None):
    return (region, at(moment), load, residual, None, None, at(loaded or moment))


def price(moment, value, region=1, loaded=None):
    return (region, at(moment), value, "day_ahead", None, at(loaded or moment))


def reading(series, moment, value, region=1, written="2026-01-01"):
    return (
        region,
        series,
        "made/up.parquet",
        at(written),
        moment and at(moment),
        value,
    )


def index(fetch_id, series, chunks, fetched="2026-01-01", status=200, region=1):
    """Build an index response row; ``chunks`` is a list of start timestamps or a raw body."""
    if isinstance(chunks, list):
        chunks = json.dumps(
            {"timestamps": [to_epoch_millis(start) for start in chunks]}
        )
    return (fetch_id, region, FILTER_IDS[series], at(fetched), status, chunks)


def payload(
    fetch_id, series, chunk_start, items, fetched="2026-01-01", status=200, region=1
):
    """Build a chunk response row; ``items`` is a list of (timestamp, value) or a raw body."""
    if isinstance(items, list):
        items = json.dumps(
            {"series": [[to_epoch_millis(ts), value] for ts, value in items]}
        )
    filter_id = FILTER_IDS.get(series, series)
    return (
        fetch_id,
        region,
        filter_id,
        to_epoch_millis(chunk_start),
        at(fetched),
        status,
        items,
    )


def make_export_rows(file_id, dataset, lines, region=1, mark=".", first_line=1):
    return [
        (file_id, n, region, dataset, mark, text)
        for n, text in enumerate(lines, first_line)
    ]


def row_counts_by_file(folder: Path | str) -> dict[str, int]:
    """Return the row count of each Parquet file, skipping underscore-prefixed (hidden) paths."""
    root = Path(str(folder).removeprefix("file:"))
    paths = (file.relative_to(root) for file in root.rglob("*.parquet"))
    visible_paths = (
        path for path in paths if not any(part.startswith("_") for part in path.parts)
    )
    return {str(path): pq.read_metadata(root / path).num_rows for path in visible_paths}


def count_rows_written_since(
    snapshot: dict[str, int], folder: Path | str
) -> dict[str, int]:
    """Count rows per partition in files written since a ``row_counts_by_file`` snapshot."""
    partition_counts = Counter()
    for path, row_count in row_counts_by_file(folder).items() - snapshot.items():
        partition_counts[path.rpartition("/")[0]] += row_count
    return dict(partition_counts)
