"""Hourly aggregation, lag features and rolling-window features.

Windows use time ranges rather than row offsets, so gaps in the data never shift a lag.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide, when

from wattline.functions.clock import hour_start, instant, period_index
from wattline.functions.columns import ColumnOrName
from wattline.functions.numeric import or_zero
from wattline.operators.blocks import (
    IS_OWN_BLOCK_COLUMN,
    BLOCK_COLUMN,
    assign_overlapping_blocks,
)
from wattline.session import checkpointed

HOUR_KEY = ["region_id", "hour_utc"]
# Models are trained on hours before this timestamp and evaluated on hours at or after it.
DEFAULT_SPLIT = datetime(2025, 1, 1)
DAY, WEEK = 24, 168

_MAX_LOOKBACK = DAY + WEEK
_BLOCK_LENGTH = timedelta(days=120)


def hourly(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute the given aggregates per region and UTC hour."""
    grouped = df.groupBy("region_id", hour_start("timestamp_utc").alias("hour_utc"))
    return grouped.agg(*(expr.alias(name) for name, expr in aggregates.items()))


def _lookback_window(max_lag: int | None, min_lag: int) -> WindowSpec:
    if min_lag > _MAX_LOOKBACK:
        raise ValueError(f"features may look back at most {_MAX_LOOKBACK} hours")
    start = Window.unboundedPreceding if max_lag is None else -max_lag
    return (
        Window.partitionBy("region_id", BLOCK_COLUMN)
        .orderBy("_hour")
        .rangeBetween(start, -min_lag)
    )


def lag_hours(value: ColumnOrName, hours: int) -> Column:
    """Return the value exactly ``hours`` hours earlier, or null if that hour is missing."""
    return F.max(value).over(_lookback_window(hours, hours))


def trailing_mean(value: ColumnOrName, window_hours: int, ending: int) -> Column:
    """Return the rolling mean over ``window_hours`` hours, up to and including lag ``ending``.

    It is computed as the difference of two running sums, so cost is independent of window size.
    """

    def rolling_total(agg_expr: Column) -> Column:
        total_before_window = agg_expr.over(
            _lookback_window(None, ending + window_hours)
        )
        return agg_expr.over(_lookback_window(None, ending)) - or_zero(
            total_before_window
        )

    return try_divide(rolling_total(F.sum(value)), rolling_total(count(value)))


def with_lag_features(hours: DataFrame, **features: Column) -> DataFrame:
    """Add features built with ``lag_hours`` and ``trailing_mean`` to an ``hourly`` series."""
    look_back = timedelta(hours=_MAX_LOOKBACK)
    return (
        assign_overlapping_blocks(
            hours, "hour_utc", look_back=look_back, length=_BLOCK_LENGTH
        )
        .withColumn("_hour", period_index("hour_utc", timedelta(hours=1)))
        .withColumns(features)
        .filter(IS_OWN_BLOCK_COLUMN)
        .drop("_hour", BLOCK_COLUMN, IS_OWN_BLOCK_COLUMN)
    )


def train_test_split(
    examples: DataFrame, split_time: datetime
) -> tuple[DataFrame, DataFrame]:
    """Checkpoint the examples and split them into train (before ``split_time``) and test sets."""
    examples = checkpointed(examples)
    is_train = col("hour_utc") < instant(split_time)
    return examples.filter(is_train), examples.filter(~is_train)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip the value to the range ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def avg_valid_load() -> Column:
    """Return an aggregate for mean grid load, excluding invalid zero and negative readings."""
    return avg(when(col("grid_load") > 0, col("grid_load")))
