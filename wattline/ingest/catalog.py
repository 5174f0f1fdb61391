"""Lookup views of the series catalog for joining to large tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from wattline.market import GENERATION
from wattline.operators.lookup import broadcast_if_small


def _filter_by_dataset(catalog: DataFrame, dataset: str | None) -> DataFrame:
    return catalog if dataset is None else catalog.filter(col("dataset") == dataset)


def series_by_filter(catalog: DataFrame, dataset: str | None = None) -> DataFrame:
    """Return a lookup from each API ``filter_id`` to its ``dataset`` and ``series_name``."""
    series = _filter_by_dataset(catalog, dataset).select(
        "filter_id", "dataset", "series_name"
    )
    return broadcast_if_small(series)


def series_by_name(catalog: DataFrame, dataset: str | None = None) -> DataFrame:
    """Return exactly one row per ``series_name``, with its ``category`` and ``is_generation``."""
    series = _filter_by_dataset(catalog, dataset).groupBy("series_name")
    return broadcast_if_small(
        series.agg(
            F.max("category").alias("category"),
            bool_or(col("dataset") == GENERATION).alias("is_generation"),
        )
    )
