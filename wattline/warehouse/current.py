"""Deduplication of staged readings to their latest version.

Readings are redelivered as duplicates and revisions. The row with the latest ``loaded_at`` is
kept, with ties broken by the highest values, so every job selects the same row for a key. Derived
time columns are dropped because recomputing them is cheaper than shuffling them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, xxhash64

from wattline.functions.clock import SECONDS_PER_DAY, epoch_seconds
from wattline.market import CONSUMPTION_SERIES
from wattline.operators.latest import latest, deduplicate_skewed_groups

SERIES_KEY = ["region_id", "energy_type"]
INSTANT_KEY = ["region_id", "timestamp_utc"]
GENERATION_KEY = [*INSTANT_KEY, "energy_type"]
GENERATION_PRECEDENCE = ["loaded_at", "generation_mwh", "category"]
PRICE_MEASURES = ("price_eur_mwh", "price_type")


def _deduplicate_readings(
    staged: DataFrame, series_key: list[str], precedence: list[str]
) -> DataFrame:
    """Return the latest reading for each series and timestamp.

    Readings arrive clustered by series, so sorting is fastest with the timestamp as the last key.
    """
    key = [*series_key, "timestamp_utc"]
    return latest(staged.select(*key, *precedence), key, precedence)


def deduplicate_skewed_days(
    staged: DataFrame, key: list[str], precedence: list[str]
) -> DataFrame:
    """Pre-deduplicate skewed days, for jobs that fully deduplicate after their own shuffle.

    Only (region, day) groups with many duplicates are reduced, so that each fits in one task.
    """
    day_hash = xxhash64(
        "region_id", floor(epoch_seconds("timestamp_utc") / SECONDS_PER_DAY)
    )
    return deduplicate_skewed_groups(
        staged.select(*key, *precedence), key, precedence, day_hash
    )


def current_generation(staged: DataFrame) -> DataFrame:
    """Return the latest generation row for each region, timestamp and energy type."""
    return _deduplicate_readings(staged, SERIES_KEY, GENERATION_PRECEDENCE)


def current_generation_values(staged: DataFrame) -> DataFrame:
    """Return ``current_generation`` without the ``category`` and ``loaded_at`` columns."""
    return _deduplicate_readings(
        staged, SERIES_KEY, ["loaded_at", "generation_mwh"]
    ).drop("loaded_at")


def current_consumption(staged: DataFrame) -> DataFrame:
    """Return the latest consumption row for each region and timestamp."""
    return _deduplicate_readings(
        staged, ["region_id"], ["loaded_at", *CONSUMPTION_SERIES]
    ).drop("loaded_at")


def current_prices(staged: DataFrame) -> DataFrame:
    """Return the latest price row for each region and timestamp, regardless of price type."""
    return _deduplicate_readings(
        staged, ["region_id"], ["loaded_at", *PRICE_MEASURES]
    ).drop("loaded_at")
