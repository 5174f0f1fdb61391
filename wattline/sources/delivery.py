"""Batch and streaming readers for the input tables in a delivery directory."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattline.functions.clock import instant
from wattline.sources.schemas import RAW_TABLES, SCHEMAS


@dataclass(frozen=True)
class Delivery:
    """An input directory that stores each table as a ``<name>.parquet`` file or subdirectory."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def raw_tables(
        self, table_names: Iterable[str] = RAW_TABLES
    ) -> dict[str, DataFrame]:
        """Return raw tables keyed by name. Defaults to generation, consumption and prices."""
        return {name: self.read(name) for name in table_names}

    def stream(self, table_name: str, max_files_per_batch: int = 10_000) -> DataFrame:
        """Read a table as a file stream with its declared schema."""
        reader = self.spark.readStream.schema(SCHEMAS[table_name])
        # The file source treats a plain path as a directory; a glob also matches a single file.
        pattern = f"{self.folder}/{{{table_name}.parquet}}"
        return reader.option("maxFilesPerTrigger", max_files_per_batch).parquet(pattern)


def snapshot_as_of(
    raw_tables: Mapping[str, DataFrame], as_of: datetime
) -> dict[str, DataFrame]:
    """Filter the raw tables to rows loaded before ``as_of``."""
    return {
        name: df.filter(col("loaded_at") < instant(as_of))
        for name, df in raw_tables.items()
    }
