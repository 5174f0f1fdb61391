"""Helpers for comparing Spark results with DuckDB results or each other, ignoring row order."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from wattline.registry import get_plain_sql


def run_duckdb_sql(folder: Path | str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with each table in the delivery directory registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def _normalized_types(table: pa.Table) -> dict[str, str]:
    """Return column types, ignoring integer width because DuckDB's date parts are all 64-bit."""
    dtypes = (
        "integer" if pa.types.is_integer(dtype) else str(dtype)
        for dtype in table.schema.types
    )
    return dict(zip(table.column_names, dtypes))


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    non_float_cols = [name for name in table.column_names if name not in float_cols]
    sorted_table = table.sort_by(
        [(name, "ascending") for name in non_float_cols + float_cols]
    )
    return sorted_table.to_pandas(integer_object_nulls=True)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert _normalized_types(actual) == _normalized_types(expected), (
        _normalized_types(actual).items() ^ _normalized_types(expected).items()
    )
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual),
        _to_sorted_pandas(expected),
        check_dtype=False,
        rtol=1e-11,
        atol=1e-9,
    )


def assert_matches_sql(actual: DataFrame, query_name: str, folder: Path | str) -> None:
    """Assert that ``actual`` matches the result of the reference SQL for ``query_name``."""
    assert_same_rows(actual, run_duckdb_sql(folder, get_plain_sql(query_name)))
