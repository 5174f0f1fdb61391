"""Hourly generation, load and price metrics, updated incrementally from three streams.

The table stores sums, counts, min/max values and the set of energy types. These aggregates are
mergeable, so a late-arriving row updates its hour without rereading that hour's earlier rows.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    flatten,
    lit,
    size,
    sort_array,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wattline.functions.bitsets import encode_name, decode_names
from wattline.functions.clock import hour_start
from wattline.market import ENERGY_TYPES
from wattline.sources.tables import Batch
from wattline.streaming.sink import Sink

HOURLY_TOTALS = "hourly_totals"

_HOUR_KEY = ["region_id", "hour_utc"]
_AVERAGED_MEASURES = ("grid_load", "residual_load", "price_eur_mwh")
_ADDITIVE_COLUMNS = (
    "value_mwh_sum",
    *(f"{name}_{part}" for name in _AVERAGED_MEASURES for part in ("sum", "count")),
    "negative_prices",
)


def _merge_partial_totals(totals_df: DataFrame) -> DataFrame:
    """Combine partial totals into one row per region and hour."""
    energy_types = array_distinct(flatten(collect_list("energy_types")))
    return totals_df.groupBy(_HOUR_KEY).agg(
        *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        sort_array(energy_types).alias("energy_types"),
    )


def _aggregate_batch(readings_df: DataFrame) -> DataFrame:
    """Compute a batch's hourly totals. Known energy types use a bitmask to reduce shuffle size."""
    price = col("price_eur_mwh")
    type_bit = col("type_bit")
    known_types = decode_names(bit_or(type_bit), ENERGY_TYPES)
    partial_totals_df = (
        readings_df.withColumn("type_bit", encode_name("energy_type", ENERGY_TYPES))
        .withColumn("other_type", when(type_bit == 0, col("energy_type")))
        .groupBy(
            "region_id", hour_start("timestamp_utc").alias("hour_utc"), "other_type"
        )
        .agg(
            *(
                F.sum(name).alias(f"{name}_sum")
                for name in ("value_mwh", *_AVERAGED_MEASURES)
            ),
            *(count(name).alias(f"{name}_count") for name in _AVERAGED_MEASURES),
            count_if(price < 0).alias("negative_prices"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            concat(known_types, array_compact(array("other_type"))).alias(
                "energy_types"
            ),
        )
    )
    return _merge_partial_totals(partial_totals_df)


def compute_hourly_metrics(totals_df: DataFrame) -> DataFrame:
    """Derive metrics from the stored totals, one row per region and UTC hour with any reading."""

    def mean(measure: str) -> Column:
        return try_divide(f"{measure}_sum", f"{measure}_count")

    return totals_df.select(
        *_HOUR_KEY,
        col("value_mwh_sum").alias("total_generation_mwh"),
        size("energy_types").cast("long").alias("energy_types_count"),
        mean("grid_load").alias("avg_grid_load_mwh"),
        mean("residual_load").alias("avg_residual_load_mwh"),
        mean("price_eur_mwh").alias("avg_price_eur_mwh"),
        col("min_price").alias("min_price_eur_mwh"),
        col("max_price").alias("max_price_eur_mwh"),
        col("negative_prices").alias("negative_price_blocks"),
    )


def start_hourly_totals(
    generation_df: DataFrame,
    consumption_df: DataFrame,
    prices_df: DataFrame,
    sink: Sink,
) -> StreamingQuery:
    """Aggregate the three raw streams into hourly totals with exactly-once semantics.

    A stream started from a new checkpoint reprocesses all files. To avoid double counting, each
    total records its stream ID, and a different stream recomputes the hour instead of adding to it.
    """
    totals_table = sink.table(HOURLY_TOTALS, "hour_utc")

    def select_non_null_readings(
        df: DataFrame, measure: str, *extra_columns: str
    ) -> DataFrame:
        non_null_df = df.filter(col(measure).isNotNull())
        return non_null_df.select("region_id", "timestamp_utc", measure, *extra_columns)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        def with_stream_id(totals_df: DataFrame) -> DataFrame:
            return totals_df.withColumn("counted_by", lit(batch.stream))

        def merge_current_stream_totals(combined_df: DataFrame) -> DataFrame:
            return with_stream_id(
                _merge_partial_totals(
                    combined_df.filter(col("counted_by") == batch.stream)
                )
            )

        if not totals_table.has_batch(batch):
            totals_table.upsert(
                with_stream_id(_aggregate_batch(batch_df)),
                _HOUR_KEY,
                merge_current_stream_totals,
                batch,
            )

    streams = (
        select_non_null_readings(generation_df, "value_mwh", "energy_type"),
        select_non_null_readings(consumption_df, "grid_load", "residual_load"),
        select_non_null_readings(prices_df, "price_eur_mwh"),
    )
    readings_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), streams
    )
    return sink.start(HOURLY_TOTALS, readings_df, process_batch)
