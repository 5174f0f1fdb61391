"""Data marts: the energy type dimension, the hourly balance and the quarter-hourly energy mix."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    bit_count,
    bit_or,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    first,
    isnotnull,
    lag,
    map_from_entries,
    month,
    quarter,
    row_number,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
    year,
)

from wattline.functions.bitsets import encode_name
from wattline.functions.calendar import YEAR_PARTS
from wattline.functions.clock import hour_start, local_date, local_hour
from wattline.functions.columns import flag, with_columns_no_pushdown
from wattline.market import CATEGORIES, CONSUMPTION_SERIES, ENERGY_TYPES
from wattline.operators.latest import latest
from wattline.sources.layout import Layout
from wattline.warehouse.current import (
    GENERATION_KEY,
    GENERATION_PRECEDENCE,
    INSTANT_KEY,
    PRICE_MEASURES,
    deduplicate_skewed_days,
)
from wattline.warehouse.staging import price_category, time_columns

LOCAL_DAY_KEY = ["region_id", "berlin_date"]
LOCAL_HOUR_KEY = [*LOCAL_DAY_KEY, "hour_berlin"]
MIX_COLUMNS = (
    *GENERATION_KEY,
    "berlin_date",
    "berlin_time",
    "hour_berlin",
    "category",
    "generation_mwh",
    *CONSUMPTION_SERIES,
    "price_eur_mwh",
    "price_type",
    "price_category",
    "generation_share_pct",
    "generation_revenue_eur",
    *YEAR_PARTS,
)


def is_renewable() -> Column:
    return col("category") == "renewable"


def energy_type_dimension(generation: DataFrame) -> DataFrame:
    """Return the distinct (energy type, category) pairs in staged generation with a surrogate key.

    The unpartitioned window only sees the distinct pairs, a few dozen rows at any input size.
    """
    window = Window.orderBy(asc_nulls_first("category"), "energy_type")
    return (
        generation.select("energy_type", "category")
        .distinct()
        .select(
            row_number().over(window).cast("long").alias("energy_type_key"),
            "energy_type",
            "category",
            flag(is_renewable()).alias("is_renewable"),
        )
    )


def _group_by_local_hour(df: DataFrame) -> GroupedData:
    """Group by ``LOCAL_HOUR_KEY``.

    Predicate pushdown is blocked so that downstream filters don't repeat the time zone conversion.
    """
    time_cols = {
        "berlin_date": local_date("timestamp_utc"),
        "hour_berlin": local_hour("timestamp_utc"),
    }
    return with_columns_no_pushdown(df.drop(*time_cols), **time_cols).groupBy(
        LOCAL_HOUR_KEY
    )


def hourly_generation(generation: DataFrame) -> DataFrame:
    """Sum generation and count distinct types and categories per region and local hour.

    Known names are encoded as bitsets, so the largest table is pre-aggregated by UTC hour before
    the shuffle. Unknown names remain grouping keys, which keeps the counts exact.
    """
    type_bit = col("type_bit")
    category_bit = col("category_bit")
    pre_aggregated = (
        generation.withColumn("type_bit", encode_name("energy_type", ENERGY_TYPES))
        .withColumn("category_bit", encode_name("category", CATEGORIES))
        .groupBy(
            "region_id",
            hour_start("timestamp_utc").alias("timestamp_utc"),
            when(type_bit == 0, col("energy_type")).alias("other_type"),
            when(category_bit == 0, col("category")).alias("other_category"),
        )
        .agg(
            F.sum("generation_mwh").alias("generation_mwh"),
            bit_or(type_bit).alias("type_bit"),
            bit_or(category_bit).alias("category_bit"),
        )
    )

    def count_distinct(bitset: Column, unknown_col: str) -> Column:
        return (bit_count(bit_or(bitset)) + size(collect_set(unknown_col))).cast("long")

    return _group_by_local_hour(pre_aggregated).agg(
        F.sum("generation_mwh").alias("total_generation_mwh"),
        count_distinct(type_bit, "other_type").alias("energy_types_count"),
        count_distinct(category_bit, "other_category").alias("energy_categories_count"),
    )


def hourly_load(consumption: DataFrame) -> DataFrame:
    """Compute average grid load and residual load per region and local hour."""
    return _group_by_local_hour(consumption).agg(
        avg("grid_load").alias("total_grid_load_mwh"),
        avg("residual_load").alias("avg_residual_load_mwh"),
    )


def hourly_prices(prices: DataFrame) -> DataFrame:
    """Compute price statistics per region and local hour."""
    price = col("price_eur_mwh")
    return _group_by_local_hour(prices).agg(
        avg(price).alias("avg_price_eur_mwh"),
        F.min(price).alias("min_price_eur_mwh"),
        F.max(price).alias("max_price_eur_mwh"),
        count_if(price < 0).alias("negative_price_blocks"),
    )


def balance_columns(generation: Column, load: Column) -> list[Column]:
    """Return the ``supply_ratio``, ``balance_gap_mwh`` and ``is_surplus`` columns.

    A row with a null load is not flagged as a surplus.
    """
    return [
        try_divide(generation, load).alias("supply_ratio"),
        (generation - load).alias("balance_gap_mwh"),
        flag(generation > load).alias("is_surplus"),
    ]


def energy_balance(
    generation: DataFrame, consumption: DataFrame, prices: DataFrame
) -> DataFrame:
    """Join generation with load and prices for each region and local hour that has generation.

    Follows the dashboard definitions: rows are not deduplicated, the repeated hour at the end of
    DST is one row, and generation is summed over the hour while load is averaged. For a balance in
    consistent units see ``wattline.analysis.balance``.
    """
    balance_cols = balance_columns(
        col("total_generation_mwh"), col("total_grid_load_mwh")
    )
    hourly = (
        hourly_generation(generation)
        .join(hourly_load(consumption), LOCAL_HOUR_KEY, "left")
        .join(hourly_prices(prices), LOCAL_HOUR_KEY, "left")
        .withColumnRenamed("berlin_date", "date")
        .select("*", *balance_cols)
    )
    return with_columns_no_pushdown(
        hourly, year=year("date"), month=month("date"), quarter=quarter("date")
    )


def _select_mix_columns(joined: DataFrame, *extra_cols: str) -> DataFrame:
    """Derive and select the mart columns, keeping ``loaded_at`` so upserts can compare versions."""
    energy = col("generation_mwh")
    price = col("price_eur_mwh")
    time_cols = {
        name: expr
        for name, expr in time_columns().items()
        if name not in joined.columns
    }
    metrics = {
        "price_category": price_category(price),
        "generation_share_pct": try_divide(energy, col("grid_load")),
        "generation_revenue_eur": price * energy,
    }
    return joined.withColumns(time_cols | metrics).select(
        *MIX_COLUMNS, "loaded_at", *extra_cols
    )


def _deduplicate_by_day(
    staged: DataFrame, series_key: list[str], precedence: list[str]
) -> DataFrame:
    """Return the latest readings, partitioned by region and local day in a single shuffle."""
    candidates = deduplicate_skewed_days(
        staged, [*INSTANT_KEY, *series_key], precedence
    )
    with_date = candidates.withColumn("berlin_date", local_date("timestamp_utc"))
    key = [*LOCAL_DAY_KEY, *series_key, "timestamp_utc"]
    return latest(with_date.repartition(*LOCAL_DAY_KEY), key, precedence)


def _with_measures(
    df: DataFrame, staged: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Add the latest ``measures`` to each row from a per-day map keyed by timestamp."""
    entry = struct("timestamp_utc", struct(*measures))
    daily_maps = (
        _deduplicate_by_day(
            staged.dropna(subset="timestamp_utc"), [], ["loaded_at", *measures]
        )
        .groupBy(LOCAL_DAY_KEY)
        .agg(map_from_entries(collect_list(entry)).alias("instants"))
    )
    matched = try_element_at("instants", col("timestamp_utc"))
    value_cols = (matched[name].alias(name) for name in measures)
    return df.join(daily_maps.hint("merge"), LOCAL_DAY_KEY, "left").select(
        *df.columns, *value_cols
    )


def energy_mix(
    generation: DataFrame, consumption: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return one row per region, quarter-hour and energy type, with load, price and revenue.

    ``generation_share_pct`` is the share of load as a fraction, despite its name. One shuffle by
    region and local day is reused for deduplication, both joins and any daily report. The joins
    don't fan out, so Spark eliminates a join whose columns a report doesn't use.
    """
    deduplicated = _deduplicate_by_day(
        generation, ["energy_type"], GENERATION_PRECEDENCE
    )
    with_load = _with_measures(deduplicated, consumption, CONSUMPTION_SERIES)
    joined = _with_measures(with_load, prices, PRICE_MEASURES)
    return _select_mix_columns(
        with_columns_no_pushdown(joined, hour_berlin=local_hour("timestamp_utc"))
    )


def arranged_energy_mix(
    generation: DataFrame, consumption: DataFrame, prices: DataFrame, layout: Layout
) -> DataFrame:
    """Build ``energy_mix`` in the write ``layout`` with a single shuffle and sort of narrow rows.

    The inputs are unioned and sorted in table order. For each timestamp, load and price rows sort
    first and are forward-filled onto the generation rows. The versions of each reading are sorted
    by descending precedence, and the first is kept.
    """
    lookups = {
        "load": (consumption, CONSUMPTION_SERIES),
        "price": (prices, PRICE_MEASURES),
    }
    lookup_dfs = (
        deduplicate_skewed_days(staged, INSTANT_KEY, ["loaded_at", *measures]).select(
            *INSTANT_KEY, "loaded_at", struct(*measures).alias(name)
        )
        for name, (staged, measures) in lookups.items()
    )
    candidates = deduplicate_skewed_days(
        generation, GENERATION_KEY, GENERATION_PRECEDENCE
    )
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), lookup_dfs, candidates
    )

    window_key = [*layout.levels, "berlin_date", *INSTANT_KEY, "file_group"]
    is_lookup_row = isnotnull("load") | isnotnull("price")
    latest_first = map(desc, [*GENERATION_PRECEDENCE, *lookups])
    window = Window.partitionBy(window_key).orderBy(
        desc("is_context"), "energy_type", *latest_first
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled_cols = {
        name: first(name, ignorenulls=True).over(running_window) for name in lookups
    }
    same_type_as_previous = (
        lag("energy_type").over(window).eqNullSafe(col("energy_type"))
    )
    is_latest = lag("is_context", default=True).over(window) | ~same_type_as_previous
    joined = (
        layout.with_levels(
            unioned.withColumn("berlin_date", local_date("timestamp_utc"))
        )
        .withColumn("file_group", layout.file_group())
        .repartition("file_group")
        .withColumn("is_context", is_lookup_row)
        .withColumns(filled_cols | {"wins": is_latest})
        .filter(col("wins") & ~col("is_context"))
        .select("*", *(f"{name}.*" for name in lookups))
    )
    return _select_mix_columns(joined, *layout.levels)
