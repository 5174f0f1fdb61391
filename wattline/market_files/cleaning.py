"""Parse downloaded files into typed tables with UTC timestamps."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattline.market import (
    CONSUMPTION,
    CONSUMPTION_SERIES,
    ENERGY_TYPES,
    GENERATION,
    PRICE,
)
from wattline.market_files.lines import LINE_ORDER, MarketFiles, irregular_steps
from wattline.session import run_concurrently
from wattline.sources.tables import Table

log = logging.getLogger(__name__)

_LINE_COLUMNS = [*LINE_ORDER, "region_id", "start_local", "end_local", "start_utc"]
_WIDE_COLUMNS = {GENERATION: ENERGY_TYPES, CONSUMPTION: CONSUMPTION_SERIES}


@dataclass(frozen=True)
class CleaningResult:
    """The rows written by a cleaning run and its counts of data quality issues."""

    rows: DataFrame
    unreadable_lines: int
    irregular_steps: int


def parse_typed_rows(files: MarketFiles, dataset: str) -> DataFrame:
    """Parse a dataset's readable lines without deduplicating repeated lines or overlapping files.

    Generation and consumption have one column per series. Bidding zones vary between price files,
    so prices have one row per line and ``zone``.
    """
    if dataset == PRICE:
        return files.one_row_per_column(dataset).select(
            *_LINE_COLUMNS,
            col("column_name").alias("zone"),
            col("value").alias("price_eur_mwh"),
        )
    value_cols = _WIDE_COLUMNS[dataset]
    return files.with_values(value_cols, dataset).select(*_LINE_COLUMNS, *value_cols)


def clean_files(files: MarketFiles, dataset: str, folder: str) -> CleaningResult:
    """Write a dataset's ``clean``, ``unreadable_lines`` and ``irregular_steps`` tables."""
    lines_df = files.readable(dataset)
    spark = lines_df.sparkSession
    base_path = f"{folder}/{dataset}"

    def write_issues(table_name: str, df: DataFrame) -> int:
        count = Table(spark, f"{base_path}/{table_name}").replace(df).count()
        if count:
            log.warning("%d rows in %s/%s", count, base_path, table_name)
        return count

    irregular_df = irregular_steps(lines_df, files.format.interval_minutes)
    jobs = [
        partial(
            Table(spark, f"{base_path}/clean").replace, parse_typed_rows(files, dataset)
        ),
        partial(write_issues, "unreadable_lines", files.unreadable(dataset)),
        partial(write_issues, "irregular_steps", irregular_df),
    ]
    return CleaningResult(*run_concurrently(spark, jobs))
