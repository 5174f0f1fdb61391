"""Data quality checks for downloaded CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
    when,
)

from wattline.functions import text
from wattline.functions.calendar import month_start
from wattline.functions.numeric import or_zero
from wattline.market_files.backfill import get_downloaded_readings
from wattline.market_files.lines import TIME_FIELDS, MarketFiles, is_readable
from wattline.warehouse.current import GENERATION_KEY, current_generation_values

# File values have two decimal places, so smaller differences in MWh are rounding errors.
EQUALITY_TOLERANCE = 0.005


def profile_columns(files: MarketFiles) -> DataFrame:
    """Count missing and negative values per file and column, and repaired end times per file.

    Fields are counted by position before the headers are joined. Every readable line has a
    first field, so the count at that position is the file's line count. Each file's counts are
    then collected into one map with an entry per field of its longest line.
    """
    lines = files.with_local_times().filter(is_readable())
    fields = files.format.fields()
    cells = lines.select(
        "file_id",
        "decimal_mark",
        "end_repaired",
        posexplode(fields).alias("index", "field"),
    )
    value_field = when(col("index") >= TIME_FIELDS, col("field"))
    counts_by_file = (
        cells.withColumn("value", text.number(value_field, "decimal_mark"))
        .groupBy("file_id", (col("index") + 1).alias("position"))
        .agg(
            struct(
                count("*").alias("lines"),
                count_if("end_repaired").alias("repaired"),
                count("value").alias("numbers"),
                count_if(col("value") < 0).alias("negatives"),
            ).alias("counts")
        )
        .groupBy("file_id")
        .agg(
            map_from_entries(collect_list(struct("position", "counts"))).alias("counts")
        )
    )
    file_stats = try_element_at("counts", lit(1))
    column_stats = try_element_at("counts", "position")
    return (
        files.header_columns()
        .join(counts_by_file, "file_id", "left")
        .select(
            "file_id",
            "position",
            "column_name",
            or_zero(file_stats["lines"]).alias("line_count"),
            or_zero(file_stats["repaired"]).alias("repaired_ends"),
            (or_zero(file_stats["lines"]) - or_zero(column_stats["numbers"])).alias(
                "missing_values"
            ),
            or_zero(column_stats["negatives"]).alias("negative_values"),
        )
    )


def residual_load_error(market_df: DataFrame) -> DataFrame:
    """Compare the published residual load with load minus wind and solar, per region."""
    return market_df.groupBy("region_id").agg(
        count("*").alias("intervals"),
        count_if(isnull("computed_residual_load")).alias("missing_computed"),
        count_if(isnull("residual_load")).alias("missing_published"),
        count("residual_error").alias("compared"),
        avg("residual_error").alias("mean_error"),
        F.max(F.abs("residual_error")).alias("max_abs_error"),
    )


def reconcile_generation(files: MarketFiles, staged: DataFrame) -> DataFrame:
    """Count matching, mismatched, file-only and warehouse-only values per series and UTC month."""
    file_value = col("value_mwh")
    warehouse_value = col("generation_mwh")
    difference = F.abs(file_value - warehouse_value)
    return (
        get_downloaded_readings(files)
        .withColumnRenamed("start_utc", "timestamp_utc")
        .join(current_generation_values(staged), GENERATION_KEY, "full")
        .groupBy(
            "region_id",
            "energy_type",
            month_start("timestamp_utc").alias("month_start"),
        )
        .agg(
            count_if(difference < EQUALITY_TOLERANCE).alias("equal_values"),
            count_if(difference >= EQUALITY_TOLERANCE).alias("different_values"),
            count_if(warehouse_value.isNull()).alias("only_in_files"),
            count_if(file_value.isNull()).alias("only_in_warehouse"),
            F.max(difference).alias("max_abs_difference"),
        )
    )
