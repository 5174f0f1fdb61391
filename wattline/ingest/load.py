"""Load lake readings into the three raw tables by region and UTC year."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    make_date,
    sequence,
    struct,
    when,
)

from wattline.functions.clock import in_year, local_date
from wattline.functions.columns import ColumnOrName
from wattline.ingest.catalog import series_by_name
from wattline.market import (
    CONSUMPTION,
    CONSUMPTION_SERIES,
    GENERATION,
    PRICE,
    PRICE_SERIES,
)
from wattline.operators.latest import find_changed_groups, latest, anti_join
from wattline.operators.lookup import LookupTable
from wattline.session import checkpointed
from wattline.sources.delivery import Delivery
from wattline.sources.layout import Layout
from wattline.sources.schemas import (
    RAW_CONSUMPTION,
    RAW_GENERATION,
    RAW_PRICES,
    RAW_TABLES,
)
from wattline.sources.tables import FILE_COLUMN, Table
from wattline.warehouse.current import GENERATION_KEY, INSTANT_KEY

RAW_TABLE_BY_DATASET = {
    GENERATION: RAW_GENERATION,
    CONSUMPTION: RAW_CONSUMPTION,
    PRICE: RAW_PRICES,
}
# Deduplication order for overlapping lake files: latest file, with ties broken by highest reading.
FILE_ORDER = ["written_at", "reading"]

_REGION_YEAR_KEY = ["region_id", "year"]
# The generation key in ``build_raw_generation``'s grouping order, so a join reuses its shuffle.
_SERIES_TIMESTAMP_KEY = ["region_id", "energy_type", "timestamp_utc"]
_CLUSTER_COLUMNS = {
    RAW_GENERATION: ["energy_type", "category"],
    RAW_CONSUMPTION: ["timestamp_utc"],
    RAW_PRICES: ["price_type"],
}


@dataclass(frozen=True)
class RawZone:
    """The three raw tables under one folder, partitioned by UTC day."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> Table:
        layout = Layout.by_day("timestamp_utc", _CLUSTER_COLUMNS[name])
        return Table(self.spark, f"{self.folder}/{name}", layout)

    def start_from(self, delivery: Delivery, name: str) -> None:
        """Overwrite a raw table with the delivered data, as the baseline for later loads."""
        self.table(name).overwrite(delivery.read(name))

    def raw_tables(self, names: Iterable[str] = RAW_TABLES) -> dict[str, DataFrame]:
        """Read the given raw tables (all three by default), keyed by table name."""
        return {name: self.table(name).read() for name in names}

    def append_missing(
        self, name: str, candidates: DataFrame, candidate_keys: DataFrame | None = None
    ) -> DataFrame:
        """Append and return the candidates whose key is not already in the table.

        Existing rows never change, and only those in the candidates' regions and days are
        shuffled. ``candidate_keys`` is a cheaper-to-read DataFrame covering every ``region_id``
        and ``timestamp_utc`` of the candidates. If given, the candidates are computed only once.
        """
        table = self.table(name)
        day = col("timestamp_utc").cast("date").alias("day")
        candidate_keys = candidates if candidate_keys is None else candidate_keys
        days = LookupTable(
            candidate_keys.select("region_id", day).distinct(), ["region_id", "day"]
        )
        existing = candidates.limit(0)
        if table.exists():
            existing = table.located(
                days.entries.withColumnRenamed("day", "timestamp_utc")
            )
        existing_in_scope = days.join_to(existing.select("*", day), "left_semi")
        join_key = _SERIES_TIMESTAMP_KEY if name == RAW_GENERATION else INSTANT_KEY
        return table.append(anti_join(candidates, existing_in_scope, join_key))


def raw_columns(
    timestamp_col: str, loaded_at: Column, *measures: ColumnOrName
) -> list[ColumnOrName]:
    """Return a raw table's columns, including the given measures. The timestamp stays in UTC."""
    return [
        "region_id",
        col(timestamp_col).alias("timestamp_utc"),
        *measures,
        local_date(timestamp_col).cast("string").alias("date_string"),
        loaded_at.alias("loaded_at"),
    ]


def _deduplicate_readings(readings: DataFrame, *keys: str) -> DataFrame:
    return latest(readings.select(*keys, *FILE_ORDER), keys, FILE_ORDER)


def build_raw_generation(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build long-format raw rows for the catalog's generation series.

    Null readings are kept, except for nuclear, whose files kept reporting nulls after the shutdown.
    """
    series = series_by_name(catalog, GENERATION)
    is_null_nuclear = (col("series_name") == "nuclear") & col("reading").isNull()
    generation = readings.filter(~is_null_nuclear).join(
        series, "series_name", "left_semi"
    )
    return (
        _deduplicate_readings(generation, "region_id", "series_name", "reading_utc")
        .join(series, "series_name")
        .withColumnsRenamed({"series_name": "energy_type", "reading": "value_mwh"})
        .select(
            raw_columns(
                "reading_utc", col("written_at"), "energy_type", "value_mwh", "category"
            )
        )
    )


def build_raw_consumption(readings: DataFrame) -> DataFrame:
    """Build wide-format raw rows: one per grid load timestamp, with a column for each series.

    A single aggregation selects each series' latest reading and pivots the series into columns.
    """
    name = col("series_name")
    version = struct(*FILE_ORDER)
    latest_per_series = (
        F.max(when(name == series, version)).alias(series)
        for series in CONSUMPTION_SERIES
    )
    pivoted = (
        readings.filter(name.isin(*CONSUMPTION_SERIES))
        .groupBy("region_id", "reading_utc")
        .agg(*latest_per_series)
        .filter(col("grid_load").isNotNull())
    )
    written_at = greatest(*(f"{series}.written_at" for series in CONSUMPTION_SERIES))
    measures = (col(f"{series}.reading").alias(series) for series in CONSUMPTION_SERIES)
    return pivoted.select(raw_columns("reading_utc", written_at, *measures))


def build_raw_prices(readings: DataFrame) -> DataFrame:
    """Build raw rows for the day-ahead price series. Null prices are kept."""
    day_ahead = readings.filter(col("series_name") == PRICE_SERIES)
    measures = (
        col("reading").alias("price_eur_mwh"),
        lit(PRICE_SERIES).alias("price_type"),
    )
    return _deduplicate_readings(day_ahead, "region_id", "reading_utc").select(
        raw_columns("reading_utc", col("written_at"), *measures)
    )


def build_raw_rows(readings: DataFrame, catalog: DataFrame, dataset: str) -> DataFrame:
    """Transform a dataset's timestamped lake readings into rows for its raw table."""
    if dataset == GENERATION:
        return build_raw_generation(readings, catalog)
    return (
        build_raw_consumption(readings)
        if dataset == CONSUMPTION
        else build_raw_prices(readings)
    )


def _with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("timestamp_utc"))


def _region_year_lookup(df: DataFrame) -> LookupTable:
    return LookupTable(
        _with_year(df).select(_REGION_YEAR_KEY).distinct(), _REGION_YEAR_KEY
    )


def _filter_by_year(readings: DataFrame, year: int | None) -> DataFrame:
    timestamp = col("reading_utc")
    return readings.filter(
        timestamp.isNotNull() if year is None else in_year(timestamp, year)
    )


def preview_generation_load(
    readings: DataFrame,
    catalog: DataFrame,
    existing: DataFrame,
    year: int | None = None,
) -> DataFrame:
    """Dry-run a raw generation load and count the changes per region, series and year.

    A load replaces whole years, so a lake that holds only part of a year silently deletes the
    rest; ``lost_instants`` reports this in advance. A timestamp counts as revised if the lake's
    value differs from that of its latest existing row.
    """
    incoming = checkpointed(
        build_raw_generation(_filter_by_year(readings, year), catalog)
    )
    affected = _region_year_lookup(incoming).join_to(_with_year(existing), "left_semi")
    old, new = (
        df.groupBy(GENERATION_KEY).agg(
            F.max(struct("loaded_at", "value_mwh")).alias(side)
        )
        for side, df in (("old", affected), ("new", incoming))
    )
    in_both = col("old").isNotNull() & col("new").isNotNull()
    is_equal = col("old.value_mwh").eqNullSafe(col("new.value_mwh"))
    return (
        old.join(new, GENERATION_KEY, "full")
        .groupBy("region_id", "energy_type", F.year("timestamp_utc").alias("year"))
        .agg(
            count_if(in_both & is_equal).alias("unchanged_instants"),
            count_if(in_both & ~is_equal).alias("revised_instants"),
            count_if(isnull("old")).alias("added_instants"),
            count_if(isnull("new")).alias("lost_instants"),
        )
    )


def load_years(
    readings: DataFrame,
    catalog: DataFrame,
    raw_zone: RawZone,
    dataset: str,
    year: int | None = None,
) -> None:
    """Load a dataset's lake readings for one UTC year, or for all years, into its raw table.

    Each region and year with readings is fully replaced; the others are unchanged. A series may
    be missing for a year. ``loaded_at`` is the lake file's write time, so loads are idempotent and
    years can be loaded in any order. Only files containing rows from a region's changed years are
    rewritten.
    """
    table = raw_zone.table(RAW_TABLE_BY_DATASET[dataset])
    raw_rows = build_raw_rows(_filter_by_year(readings, year), catalog, dataset)
    if not table.exists():
        table.overwrite(raw_rows)
        return
    incoming = checkpointed(_with_year(raw_rows))
    region_years = _region_year_lookup(incoming)
    year_start = make_date("year", lit(1), lit(1))
    days = explode(sequence(year_start, add_months(year_start, 12) - 1)).alias(
        "timestamp_utc"
    )
    pruned = table.located(region_years.entries.select("region_id", days))
    existing = region_years.join_to(_with_year(pruned), "left_semi")
    changed_keys = find_changed_groups(
        existing.drop(FILE_COLUMN), incoming, _REGION_YEAR_KEY
    )
    changed = LookupTable(
        changed_keys.withColumn("is_replaced", lit(True)), _REGION_YEAR_KEY
    )
    table.rewrite(
        outdated=changed.join_to(existing, "left_semi"),
        keep=lambda df: changed.join_to(_with_year(df)).filter(isnull("is_replaced")),
        added=changed.join_to(incoming, "left_semi").select(raw_rows.columns),
    )
