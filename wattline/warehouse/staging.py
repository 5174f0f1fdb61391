"""Staging layer: drop raw rows with a null measure and add local time and calendar columns.

Duplicate rows and keys are preserved for the marts to handle. Year, month and quarter are
derived from the UTC timestamp, so they can differ from ``berlin_date`` around midnight.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, month, quarter, when, year

from wattline.functions.clock import local_date, local_hour, local_time
from wattline.functions.columns import bucketize
from wattline.sources.layout import Layout

# Upper bounds of the price categories, in EUR/MWh.
PRICE_CATEGORIES = {"negative": 0, "low": 20, "medium": 50, "high": 100}

_LEADING_COLUMNS = ("region_id", "timestamp_utc", "berlin_time", "berlin_date")
_TRAILING_COLUMNS = (
    "date_string",
    "year",
    "month",
    "hour_berlin",
    "quarter",
    "loaded_at",
)


def time_columns() -> dict[str, Column]:
    """Derive the local time, date and hour and the UTC calendar columns from ``timestamp_utc``."""
    timestamp_utc = col("timestamp_utc")
    return {
        "berlin_time": local_time(timestamp_utc),
        "berlin_date": local_date(timestamp_utc),
        "hour_berlin": local_hour(timestamp_utc),
        "year": year(timestamp_utc),
        "month": month(timestamp_utc),
        "quarter": quarter(timestamp_utc),
    }


def _drop_nulls_and_add_time_columns(raw: DataFrame, measure_col: str) -> DataFrame:
    return raw.filter(col(measure_col).isNotNull()).withColumns(time_columns())


def price_category(price: Column) -> Column:
    """Return the price category label, or null if the price is null."""
    return when(price.isNotNull(), bucketize(price, PRICE_CATEGORIES, "very_high"))


def stage_generation(raw: DataFrame) -> DataFrame:
    """Stage non-null generation readings. ``renewable_share_pct`` is an always-null placeholder."""
    return _drop_nulls_and_add_time_columns(raw, "value_mwh").select(
        *_LEADING_COLUMNS,
        "energy_type",
        "category",
        col("value_mwh").alias("generation_mwh"),
        lit(None).cast("double").alias("renewable_share_pct"),
        *_TRAILING_COLUMNS,
    )


def stage_consumption(raw: DataFrame) -> DataFrame:
    """Stage consumption rows with a non-null grid load. The other two measures may be null."""
    return _drop_nulls_and_add_time_columns(raw, "grid_load").select(
        *_LEADING_COLUMNS,
        "grid_load",
        "residual_load",
        "pumped_storage_consumption",
        *_TRAILING_COLUMNS,
    )


def stage_prices(raw: DataFrame) -> DataFrame:
    """Stage non-null prices of all price types and add the price category."""
    price = col("price_eur_mwh")
    return _drop_nulls_and_add_time_columns(raw, "price_eur_mwh").select(
        *_LEADING_COLUMNS,
        price,
        "price_type",
        price_category(price).alias("price_category"),
        *_TRAILING_COLUMNS,
    )


def arranged(
    stage: Callable[[DataFrame], DataFrame], raw: DataFrame, layout: Layout
) -> DataFrame:
    """Stage ``raw`` and repartition it for writing according to ``layout``.

    Time and calendar columns other than ``berlin_date`` are computed after the shuffle.
    """
    staged_df = stage(raw)
    deferred_cols = {
        name: expr for name, expr in time_columns().items() if name != "berlin_date"
    }
    repartitioned_df = layout.arrange(staged_df.drop(*deferred_cols))
    return repartitioned_df.withColumns(deferred_cols).select(
        *staged_df.columns, *layout.levels
    )
