"""Incremental load: ingest fetched chunks into the lake and append new readings to raw tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from wattline.functions.clock import instant
from wattline.ingest.lake import Lake, ingest
from wattline.ingest.load import RAW_TABLE_BY_DATASET, RawZone, build_raw_rows
from wattline.market import (
    CONSUMPTION,
    DATASETS,
    GENERATION,
    INGEST_PERIOD,
    PRICE,
    Period,
)
from wattline.session import run_concurrently
from wattline.sources.delivery import Delivery
from wattline.sources.schemas import SERIES_CATALOG

_MEASURES = {GENERATION: "value_mwh", CONSUMPTION: "grid_load", PRICE: "price_eur_mwh"}


def append_fetched(
    delivery: Delivery, folder: str, period: Period = INGEST_PERIOD
) -> DataFrame:
    """Load a period's chunks into ``lake`` and ``raw`` under ``folder``, and summarize ``raw``.

    A missing raw table is initialized from the delivered one. Readings whose key already exists
    are skipped, so reruns add no duplicates. Returns the row count, value sum and number of rows
    appended by this run, per table, region and UTC day.
    """
    spark = delivery.spark
    lake = Lake(spark, f"{folder}/lake")
    raw = RawZone(spark, f"{folder}/raw")
    in_period = col("reading_utc").between(instant(period.start), instant(period.end))

    def ingest_and_append(dataset: str) -> DataFrame:
        table_name = RAW_TABLE_BY_DATASET[dataset]
        if not raw.table(table_name).exists():
            raw.start_from(delivery, table_name)
        ingest(delivery, lake, dataset, period)
        readings = lake.readings(dataset).filter(in_period)
        candidates = build_raw_rows(readings, delivery.read(SERIES_CATALOG), dataset)
        timestamps = readings.withColumnRenamed("reading_utc", "timestamp_utc")
        appended = raw.append_missing(table_name, candidates, timestamps)
        daily_summary = _summarize_by_day(
            raw.table(table_name).read(), appended, _MEASURES[dataset]
        )
        return daily_summary.select(lit(table_name).alias("table_name"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(ingest_and_append, d) for d in DATASETS]),
    )


def _summarize_by_day(
    stored: DataFrame, appended: DataFrame, measure_col: str
) -> DataFrame:
    group_cols = ["region_id", col("timestamp_utc").cast("date").alias("utc_date")]
    append_markers = appended.select(*group_cols, lit(True).alias("is_mark"))
    return (
        stored.select(*group_cols, measure_col)
        .unionByName(append_markers, allowMissingColumns=True)
        .groupBy("region_id", "utc_date")
        .agg(
            count_if(isnull("is_mark")).alias("row_count"),
            count("is_mark").alias("appended_rows"),
            F.sum(measure_col).alias("value_sum"),
        )
    )
