"""CSV exports for consumers that don't read Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {"header": "true", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS"}


def write_export(df: DataFrame, folder: str) -> None:
    """Write CSV files with a header to a new directory, sorted by region and timestamp.

    The sort order is global across the numbered part files. Range partitioning, unlike
    partitioning by region, lets a large region span several files.
    """
    df.orderBy("region_id", "timestamp_utc").write.options(**_CSV_OPTIONS).csv(folder)


def read_export(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV export with UTC timestamps, failing on a header mismatch or malformed value."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        folder, schema, mode="FAILFAST", enforceSchema=False
    )
