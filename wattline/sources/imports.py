"""Import downloaded CSVs, saved API responses and per-series Parquet files into a delivery.

Each reader takes the files of one region and returns rows in the schema of a delivered table. A
file's modification time is used as its download, fetch or write time. The delivery maintains a
file registry that gives each registered file a stable, unique ID.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    row_number,
    shiftleft,
    unix_millis,
    when,
)

from wattline.functions.clock import from_epoch_millis
from wattline.market import CONSUMPTION_SERIES, ENERGY_TYPES
from wattline.operators.latest import anti_join
from wattline.operators.lookup import LookupTable
from wattline.session import checkpointed
from wattline.sources import schemas
from wattline.sources.delivery import Delivery
from wattline.sources.folders import Folder
from wattline.sources.tables import Table

# The market API's filter ID for each series, with its dataset and category.
PUBLISHED_SERIES = (
    (4066, "generation", "biomass", "renewable"),
    (1226, "generation", "hydropower", "renewable"),
    (1225, "generation", "wind_offshore", "renewable"),
    (4067, "generation", "wind_onshore", "renewable"),
    (4068, "generation", "photovoltaics", "renewable"),
    (1228, "generation", "other_renewable", "other"),
    (1224, "generation", "nuclear", "other"),
    (1223, "generation", "lignite", "fossil"),
    (4069, "generation", "hard_coal", "fossil"),
    (4071, "generation", "fossil_gas", "fossil"),
    (4070, "generation", "hydro_pumped_storage", "other"),
    (1227, "generation", "other_conventional", "other"),
    (410, "consumption", "grid_load", None),
    (4359, "consumption", "residual_load", None),
    (4387, "consumption", "pumped_storage_consumption", None),
    (4169, "price", "day_ahead", None),
)

NANOSECONDS_SETTING = "spark.sql.legacy.parquet.nanosAsLong"

# For each table, the columns that identify a row's source file or entry.
_LINEAGE_KEYS = {
    schemas.EXPORT_LINES: ["file_id"],
    schemas.CHUNK_INDEXES: ["fetch_id"],
    schemas.CHUNK_PAYLOADS: ["fetch_id"],
    schemas.LAKE_READINGS: ["region_id", "file_path", "written_at"],
    schemas.SERIES_CATALOG: ["filter_id"],
}
_SOURCE_FILE_KEY = ["region_id", "source_path", "modified_ms"]
_SERIAL_BITS = 31


def _region_id_column(region_id: int | Column) -> Column:
    return lit(region_id).cast("long").alias("region_id")


def _modified_at() -> Column:
    return from_epoch_millis(unix_millis("_metadata.file_modification_time"))


def _source_columns(region_id: int | Column) -> list[Column]:
    modified_ms = unix_millis("_metadata.file_modification_time").alias("modified_ms")
    return [
        _region_id_column(region_id),
        col("_metadata.file_path").alias("source_path"),
        modified_ms,
    ]


def with_file_ids(delivery: Delivery, df: DataFrame) -> DataFrame:
    """Add ``file_id``, looked up by ``region_id``, ``source_path`` and ``modified_ms``.

    An ID combines the modification time in seconds with a serial number within that second, so
    later files get higher IDs. New files are first added to the delivery's file registry.
    """
    registry = Table(delivery.spark, f"{delivery.folder}/_imports/files")
    files_df = checkpointed(df.select(_SOURCE_FILE_KEY).distinct())
    registered_df = registry.located(
        files_df.withColumn("file_id", lit(0).cast("long"))
    )
    second = floor(col("modified_ms") / 1_000).alias("second")
    serial = row_number().over(
        Window.partitionBy("second").orderBy(*reversed(_SOURCE_FILE_KEY))
    )
    last_id = coalesce("last_id", shiftleft("second", _SERIAL_BITS))
    registry.append(
        anti_join(files_df, registered_df, _SOURCE_FILE_KEY)
        .select("*", second)
        .join(
            registered_df.groupBy(second).agg(F.max("file_id").alias("last_id")),
            "second",
            "left",
        )
        .select(*_SOURCE_FILE_KEY, (last_id + serial).alias("file_id"))
    )
    id_lookup = LookupTable(
        registry.read().join(files_df, _SOURCE_FILE_KEY, "left_semi"), _SOURCE_FILE_KEY
    )
    return id_lookup.join_to(df, "inner")


def _extract_from_path(pattern: str) -> Column:
    return nullif(regexp_extract("_metadata.file_path", pattern, 1), lit(""))


def published_catalog(spark: SparkSession) -> DataFrame:
    """Return the market API's ``series_catalog``."""
    return spark.createDataFrame(
        list(PUBLISHED_SERIES), schemas.SCHEMAS[schemas.SERIES_CATALOG]
    )


def read_csv_files(
    delivery: Delivery,
    path: str,
    region_id: int | Column,
    dataset: str,
    decimal_mark: str = ".",
    home_zone: str | None = None,
    separator: str = ";",
) -> DataFrame:
    """Read downloaded CSV files as ``export_lines``.

    ``region_id`` is an integer or a partition column from subdirectories such as ``region=7``.
    ``home_zone`` is the header of the region's own price column, which is renamed ``Home/Zone``.
    Large files are read in splits, with line numbers continuing across splits.
    """
    raw_lines_df = checkpointed(
        delivery.spark.read.text(path).select(
            *_source_columns(region_id),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("sequence"),
            col("value").alias("line_text"),
        )
    )
    lines_df = with_file_ids(delivery, raw_lines_df)
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split")
    )
    offsets_df = (
        lines_df.groupBy("file_id", "split")
        .agg(count("*").alias("lines"), F.max("sequence").alias("last"))
        .select("file_id", "split", (cumulative_lines - col("last")).alias("shift"))
    )
    line_no = col("sequence") + col("shift")
    text = col("line_text")
    if home_zone:
        header_pattern = rf"(?<={re.escape(separator)}) *{re.escape(home_zone)} +\["
        text = when(
            line_no == 1, regexp_replace(text, header_pattern, "Home/Zone [")
        ).otherwise(text)
    return lines_df.join(offsets_df, ["file_id", "split"]).select(
        "file_id",
        line_no.alias("line_no"),
        "region_id",
        lit(dataset).alias("dataset"),
        lit(decimal_mark).alias("decimal_mark"),
        text.alias("line_text"),
    )


def _build_response_rows(
    delivery: Delivery,
    path_glob: str,
    region_id: int,
    extra_columns: Sequence[Column] = (),
) -> DataFrame:
    responses_df = delivery.spark.read.text(path_glob, wholetext=True).select(
        *_source_columns(region_id),
        _extract_from_path(r"/(\d+)/[^/]+$").cast("long").alias("filter_id"),
        *extra_columns,
        _modified_at().alias("fetched_at"),
        lit(200).alias("http_status"),
        col("value").alias("body"),
    )
    output_columns = responses_df.drop("source_path", "modified_ms").columns
    return with_file_ids(delivery, responses_df).select(
        col("file_id").alias("fetch_id"), *output_columns
    )


def read_index_files(delivery: Delivery, folder: str, region_id: int) -> DataFrame:
    """Read responses ``<folder>/<filter id>/index*.json`` as ``chunk_indexes``."""
    return _build_response_rows(delivery, f"{folder}/*/index*.json", region_id)


def read_payload_files(delivery: Delivery, folder: str, region_id: int) -> DataFrame:
    """Read responses ``<folder>/<filter id>/*_<chunk start in ms>.json`` as ``chunk_payloads``."""
    chunk_ms = _extract_from_path(r"(\d+)\.json$").cast("long").alias("chunk_ms")
    return _build_response_rows(
        delivery, f"{folder}/*/*_*[0-9].json", region_id, [chunk_ms]
    )


def read_series_files(
    spark: SparkSession, folder: str, region_id: int, nanoseconds: bool = False
) -> DataFrame:
    """Read Parquet files ``<folder>/<dataset>/type=<series>/year=<year>/*`` as ``lake_readings``.

    Each file has a UTC ``datetime`` and one value column, named after its series or
    ``price_eur_mwh``. Spark can only read the nanosecond timestamps written by pandas as longs;
    for those files, set ``nanoseconds`` and enable ``NANOSECONDS_SETTING`` on the session.
    """
    value_columns = (*ENERGY_TYPES, *CONSUMPTION_SERIES, "price_eur_mwh")
    timestamp_type = "timestamp_ntz"
    timestamp = col("datetime")
    if nanoseconds:
        timestamp_type = "bigint"
        timestamp = from_epoch_millis(expr("datetime div 1000000"))
    schema = ", ".join(
        [f"datetime {timestamp_type}", *(f"{name} double" for name in value_columns)]
    )
    series_df = spark.read.schema(schema).parquet(f"{folder}/*/type=*/year=*/*.parquet")
    return series_df.select(
        _region_id_column(region_id),
        _extract_from_path(r"/type=([^/]+)/year=").alias("series_name"),
        _extract_from_path(r"([^/]+/type=[^/]+/year=.+)$").alias("file_path"),
        _modified_at().alias("written_at"),
        timestamp.alias("reading_utc"),
        coalesce(*value_columns).alias("reading"),
    )


def append_to_delivery(delivery: Delivery, table_name: str, df: DataFrame) -> None:
    """Append rows to a delivered table, skipping source files that were already imported."""
    if Folder(delivery.spark, delivery.path(table_name)).exists():
        lineage_keys = _LINEAGE_KEYS[table_name]
        imported_df = (
            delivery.read(table_name)
            .select(*lineage_keys, lit(True).alias("is_known"))
            .distinct()
        )
        flagged_df = LookupTable(imported_df, lineage_keys).join_to(df)
        df = flagged_df.where(col("is_known").isNull()).select(df.columns)
    df.write.mode("append").parquet(delivery.path(table_name))
