"""Not-null and uniqueness tests declared on raw, staged and mart tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, isnull, lit, pmod

from wattline.functions.clock import (
    period_index,
    seconds_to_interval,
    interval_since_epoch,
)
from wattline.functions.columns import flag, make_struct
from wattline.functions.numeric import or_zero, row_sum
from wattline.market import STEP, STEP_SECONDS
from wattline.sources.schemas import RAW_CONSUMPTION, RAW_GENERATION, RAW_PRICES
from wattline.warehouse.current import GENERATION_KEY
from wattline.warehouse.models import (
    MIX,
    STAGED_CONSUMPTION,
    STAGED_GENERATION,
    STAGED_PRICES,
    compute_model,
)

NOT_NULL_COLUMNS = {
    RAW_GENERATION: ("timestamp_utc", "energy_type", "value_mwh"),
    RAW_CONSUMPTION: ("timestamp_utc", "grid_load"),
    RAW_PRICES: ("timestamp_utc", "price_eur_mwh"),
    STAGED_GENERATION: ("timestamp_utc", "energy_type", "generation_mwh"),
    STAGED_CONSUMPTION: ("timestamp_utc",),
    STAGED_PRICES: ("timestamp_utc",),
    MIX: ("timestamp_utc", "energy_type", "generation_mwh"),
}
UNIQUE_KEYS = {STAGED_GENERATION: GENERATION_KEY}

_STEPS_PER_BLOCK = 12


def _check_not_null(model: str, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the nulls in each of ``columns`` in a single pass."""
    results = (
        make_struct(
            model=model,
            column_name=name,
            test_name="not_null",
            failures=count_if(isnull(name)),
        )
        for name in columns
    )
    return rows.agg(array(*results).alias("results")).select(inline("results"))


def _check_unique(model: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count the keys that have duplicates. ``key`` must include ``timestamp_utc``.

    Each time block is aggregated into one row with a counter per quarter-hour to reduce shuffle
    size. Block and step together identify the exact timestamp, even off the 15-minute grid.
    """
    step = or_zero(pmod(period_index("timestamp_utc", STEP), _STEPS_PER_BLOCK))
    block = interval_since_epoch("timestamp_utc") - seconds_to_interval(
        col("step") * STEP_SECONDS
    )
    counters = {
        f"at_{n}": F.sum(flag(col("step") == n)) for n in range(_STEPS_PER_BLOCK)
    }
    block_counts = (
        rows.withColumn("step", step)
        .groupBy(*(name for name in key if name != "timestamp_utc"), block)
        .agg(*(counter.alias(name) for name, counter in counters.items()))
    )
    duplicate_key_count = row_sum(*(flag(col(name) > 1) for name in counters))
    return block_counts.select(
        lit(model).alias("model"),
        lit(",".join(key)).alias("column_name"),
        lit("unique").alias("test_name"),
        or_zero(F.sum(duplicate_key_count)).alias("failures"),
    )


def run_declared_tests(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one result row per test. Models missing from ``tables`` are derived from the rest."""
    results = [
        check(model, compute_model(model, tables), columns)
        for check, columns_by_model in (
            (_check_not_null, NOT_NULL_COLUMNS),
            (_check_unique, UNIQUE_KEYS),
        )
        for model, columns in columns_by_model.items()
    ]
    return reduce(DataFrame.unionByName, results).withColumn(
        "passed", col("failures") == 0
    )


def describe_failures(results: DataFrame) -> list[str]:
    """Return a one-line message for each failed test."""
    return sorted(
        f"{row.test_name}({row.column_name}) on {row.model}: {row.failures} failures"
        for row in results.collect()
        if not row.passed
    )
