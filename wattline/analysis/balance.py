"""Hourly energy balance using grid operator conventions, and detection of generation drops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wattline.functions.clock import hour_start
from wattline.functions.numeric import or_zero, percent, sum_where
from wattline.operators.blocks import with_neighbours
from wattline.warehouse.current import (
    SERIES_KEY,
    current_consumption,
    current_generation,
    current_generation_values,
)
from wattline.warehouse.marts import balance_columns, is_renewable


def hourly_energy_balance(
    generation_df: DataFrame, consumption_df: DataFrame
) -> DataFrame:
    """Compare total generation and total load per region and UTC hour, using deduplicated readings.

    The dashboard balance includes duplicates and compares a sum with a mean, which inflates the
    supply ratio about fourfold. ``load_intervals`` shows whether the hour's load data is complete.
    """
    group_cols = ["region_id", hour_start("timestamp_utc").alias("hour_utc")]
    supply_df = (
        current_generation(generation_df)
        .groupBy(group_cols)
        .agg(
            F.sum("generation_mwh").alias("generation_mwh"),
            sum_where(is_renewable(), "generation_mwh").alias("renewable_mwh"),
        )
    )
    demand_df = (
        current_consumption(consumption_df)
        .groupBy(group_cols)
        .agg(
            F.sum("grid_load").alias("load_mwh"),
            F.sum("residual_load").alias("residual_load_mwh"),
            count("*").alias("load_intervals"),
        )
    )
    ratio, gap, is_surplus = balance_columns(col("generation_mwh"), col("load_mwh"))
    return (
        supply_df.join(demand_df, ["region_id", "hour_utc"], "left")
        .withColumn("load_intervals", or_zero("load_intervals"))
        .select("*", gap, ratio, is_surplus)
    )


def find_generation_drops(
    generation_df: DataFrame,
    min_previous_mwh: float = 100.0,
    threshold_pct: float = 50.0,
) -> DataFrame:
    """Return deduplicated readings that dropped by more than ``threshold_pct`` in 15 minutes.

    Drops from below ``min_previous_mwh`` are ignored as noise. A missing reading is treated as a
    data gap, not a drop.
    """
    current_mwh = col("generation_mwh")
    previous_mwh = col("previous_mwh")
    return (
        with_neighbours(
            current_generation_values(generation_df),
            SERIES_KEY,
            "timestamp_utc",
            current_mwh,
        )
        .withColumnRenamed("before", "previous_mwh")
        .filter(
            (previous_mwh >= min_previous_mwh)
            & (current_mwh < previous_mwh * (1 - threshold_pct / 100))
        )
        .select(*SERIES_KEY, "timestamp_utc", previous_mwh, current_mwh)
        .withColumn("drop_pct", percent(previous_mwh - current_mwh, previous_mwh))
    )
