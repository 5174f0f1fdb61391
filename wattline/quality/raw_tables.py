"""Data quality checks for the three raw tables. Years are in UTC and duplicates are counted."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    least,
    lit,
    xxhash64,
    year,
)

from wattline.functions.calendar import month_start
from wattline.functions.clock import minutes_between
from wattline.functions.columns import first_match
from wattline.ingest.catalog import series_by_name
from wattline.market import CONSUMPTION, GENERATION, PRICE, STEP_MINUTES
from wattline.operators.blocks import with_neighbours
from wattline.operators.gaps import find_gaps
from wattline.sources.schemas import RAW_CONSUMPTION, RAW_GENERATION, RAW_PRICES
from wattline.warehouse.current import SERIES_KEY, current_generation_values

_LATE_THRESHOLDS_DAYS = (2, 7, 31)
# 2**15 registers give a standard error below 0.6 percent in 16 KB per sketch.
_SKETCH_BITS = 15


@dataclass(frozen=True)
class _TableCheckSpec:
    """A raw table's main measure and the labels used for it in check results."""

    table: str
    dataset: str
    short_name: str
    measure: str
    metric: str
    has_types: bool = False


_TABLE_CHECK_SPECS = (
    _TableCheckSpec(
        RAW_GENERATION, GENERATION, "generation", "value_mwh", "generation values", True
    ),
    _TableCheckSpec(
        RAW_CONSUMPTION, CONSUMPTION, "consumption", "grid_load", "grid_load values"
    ),
    _TableCheckSpec(RAW_PRICES, PRICE, "prices", "price_eur_mwh", "prices EUR/MWh"),
)


def _check_all_tables(
    tables: Mapping[str, DataFrame],
    check: Callable[[DataFrame, _TableCheckSpec], DataFrame],
) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (check(tables[spec.table], spec) for spec in _TABLE_CHECK_SPECS),
    )


def _year() -> Column:
    return year("timestamp_utc").alias("year")


def table_volumes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, distinct energy type count and time range per table and year."""

    def compute_volumes(df: DataFrame, spec: _TableCheckSpec) -> DataFrame:
        type_count = count_distinct("energy_type") if spec.has_types else lit(0)
        return df.groupBy(lit(spec.table).alias("table_name"), _year()).agg(
            count("*").alias("row_count"),
            type_count.alias("energy_types"),
            F.min("timestamp_utc").alias("min_ts"),
            F.max("timestamp_utc").alias("max_ts"),
        )

    return _check_all_tables(tables, compute_volumes)


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls in the timestamp, main measure and energy type per table and year."""

    def count_nulls(df: DataFrame, spec: _TableCheckSpec) -> DataFrame:
        null_type_count = count_if(isnull("energy_type")) if spec.has_types else lit(0)
        return df.groupBy(lit(spec.short_name).alias("table_name"), _year()).agg(
            count_if(isnull("timestamp_utc")).alias("null_timestamp"),
            count_if(isnull(spec.measure)).alias("null_value"),
            null_type_count.alias("null_energy_type"),
        )

    return _check_all_tables(tables, count_nulls)


def value_ranges(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the yearly minimum, maximum and mean of each main measure, including outliers."""

    def compute_ranges(df: DataFrame, spec: _TableCheckSpec) -> DataFrame:
        return df.groupBy(lit(spec.metric).alias("metric"), _year()).agg(
            F.min(spec.measure).alias("min_val"),
            F.max(spec.measure).alias("max_val"),
            avg(spec.measure).alias("avg_val"),
        )

    return _check_all_tables(tables, compute_ranges)


def find_time_gaps(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find gaps longer than 15 minutes between the non-null values of each series."""

    def select_timestamps(df: DataFrame, spec: _TableCheckSpec) -> DataFrame:
        series_name = col("energy_type") if spec.has_types else lit(spec.measure)
        labels = {"dataset": lit(spec.dataset), "series_name": series_name}
        non_null_df = df.filter(col(spec.measure).isNotNull())
        return non_null_df.withColumns(labels).select(*series_keys, "timestamp_utc")

    series_keys = ["region_id", "dataset", "series_name"]
    return find_gaps(
        _check_all_tables(tables, select_timestamps), series_keys, "timestamp_utc"
    ).select(
        *series_keys,
        col("last_before").alias("last_before_utc"),
        col("first_after").alias("first_after_utc"),
        minutes_between("last_before", "first_after").alias("gap_minutes"),
    )


def arrival_delays(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize the delay between event time and load time per table and UTC month.

    A weekly incremental refresh misses rows that arrive over a week late, so the counts show
    how often a full refresh is needed and how far back it must go.
    """
    delay = col("loaded_at") - col("timestamp_utc")
    delay_hours = minutes_between("timestamp_utc", "loaded_at") / 60

    def summarize_delays(df: DataFrame, spec: _TableCheckSpec) -> DataFrame:
        month = month_start("timestamp_utc").alias("month_start")
        return df.groupBy(lit(spec.table).alias("table_name"), month).agg(
            count("*").alias("row_count"),
            *(
                count_if(delay > timedelta(days=n)).alias(f"over_{n}_days")
                for n in _LATE_THRESHOLDS_DAYS
            ),
            avg(delay_hours).alias("mean_delay_hours"),
            F.max(delay_hours).alias("max_delay_hours"),
        )

    return _check_all_tables(tables, summarize_delays)


def check_catalog_consistency(generation: DataFrame, catalog: DataFrame) -> DataFrame:
    """Validate each energy type and category pair in raw generation against the catalog.

    Renewable shares use each row's own category, so ``generation_mwh`` shows how much energy is
    misclassified when the category is wrong or missing.
    """
    pair_stats = generation.groupBy("energy_type", "category").agg(
        count("*").alias("row_count"),
        F.sum("value_mwh").alias("generation_mwh"),
        F.min("timestamp_utc").alias("first_utc"),
        F.max("timestamp_utc").alias("last_utc"),
    )
    catalog_series = series_by_name(catalog, GENERATION).withColumnsRenamed(
        {"series_name": "energy_type", "category": "catalog_category"}
    )
    findings = {
        "unknown_type": isnull("is_generation"),
        "consistent": col("category").eqNullSafe(col("catalog_category")),
        "missing_category": isnull("category"),
    }
    return pair_stats.join(catalog_series, "energy_type", "left").select(
        *pair_stats.columns,
        "catalog_category",
        first_match(findings, "wrong_category").alias("finding"),
    )


def detect_generation_spikes(
    staged: DataFrame, factor: float = 5.0, floor_mwh: float = 10.0
) -> DataFrame:
    """Find current readings of at least ``floor_mwh`` that exceed ``factor`` times each neighbour.

    No plant ramps up and down that much within half an hour, so a spike indicates a misplaced
    decimal point. ``expected_mwh``, the mean of the neighbours, is the suggested replacement.
    """
    energy = col("generation_mwh")
    previous_energy = col("before")
    next_energy = col("after")
    is_spike = (energy > factor * F.abs(previous_energy)) & (
        energy > factor * F.abs(next_energy)
    )
    return (
        with_neighbours(
            current_generation_values(staged), SERIES_KEY, "timestamp_utc", energy
        )
        .filter((energy >= floor_mwh) & is_spike)
        .select(
            *SERIES_KEY,
            "timestamp_utc",
            energy,
            ((previous_energy + next_energy) / 2).alias("expected_mwh"),
        )
    )


def check_series_continuity(generation: DataFrame) -> DataFrame:
    """Count missing, duplicate and conflicting timestamps per generation series and year."""
    timestamp_stats = generation.groupBy(
        "region_id", "energy_type", "timestamp_utc"
    ).agg(
        count("*").alias("records"),
        (F.min("value_mwh") != F.max("value_mwh")).alias("conflicts"),
    )
    span_minutes = minutes_between(F.min("timestamp_utc"), F.max("timestamp_utc"))
    expected_count = floor(span_minutes / STEP_MINUTES) + 1
    return timestamp_stats.groupBy("region_id", "energy_type", _year()).agg(
        F.sum("records").alias("total_records"),
        count("*").alias("unique_timestamps"),
        expected_count.alias("expected_timestamps"),
        greatest(expected_count - count("*"), lit(0)).alias("missing_timestamps"),
        count_if(col("records") > 1).alias("repeated_timestamps"),
        count_if("conflicts").alias("conflicting_timestamps"),
    )


def estimate_coverage(generation: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct counts per energy type and year.

    Far fewer distinct readings than rows indicate a duplicate load. This takes one scan and only
    shuffles fixed-size HyperLogLog sketches, while ``check_series_continuity`` shuffles every key.
    """

    def estimate_distinct(*columns: str) -> Column:
        estimate = hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), _SKETCH_BITS))
        return least(estimate, count("*"))

    return generation.groupBy("energy_type", _year()).agg(
        count("*").alias("total_records"),
        estimate_distinct("region_id", "timestamp_utc").alias("distinct_readings"),
        estimate_distinct("timestamp_utc").alias("distinct_timestamps"),
    )
