"""Definitions of the 24 warehouse tables, with their dependencies and storage layouts."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from wattline.functions.clock import in_local_period
from wattline.market import STUDY_PERIOD, Period
from wattline.sources.layout import DEFAULT_GRAIN, Layout
from wattline.sources.schemas import RAW_CONSUMPTION, RAW_GENERATION, RAW_PRICES
from wattline.sources.tables import Table
from wattline.warehouse import marts, staging
from wattline.warehouse.reports import (
    green_days,
    green_hours,
    mix,
    prices,
    summaries,
    surplus,
)

STAGED_GENERATION = "stg_generation"
STAGED_CONSUMPTION = "stg_consumption"
STAGED_PRICES = "stg_prices"
STAGED_TABLES = (STAGED_GENERATION, STAGED_CONSUMPTION, STAGED_PRICES)
BALANCE = "fct_energy_balance"
MIX = "mart_energy_mix"
DAILY = "rpt_daily_summary"

UPDATED_AT_COLUMN = "updated_at"


@dataclass(frozen=True)
class Model:
    """A table computed by ``build`` from the upstream tables named in ``reads``.

    With a ``time`` column it is partitioned by year, or by the warehouse's grain if it is
    ``quarter_hourly``. Its files are sorted by ``time`` and ``then_by``. ``stamped`` tables have
    an ``updated_at`` audit column, and ``internal`` columns are used only for updates.
    ``build_arranged`` builds the same rows in a given layout, avoiding a shuffle on write.
    A ``periodic`` report covers a range of local dates and needs no readings outside it.
    """

    layer: str
    build: Callable[..., DataFrame]
    reads: tuple[str, ...]
    time: str | None = None
    quarter_hourly: bool = False
    then_by: tuple[str, ...] = ()
    stamped: bool = False
    internal: tuple[str, ...] = ()
    build_arranged: Callable[..., DataFrame] | None = None
    periodic: bool = False


def _staging(build: Callable[..., DataFrame], source: str) -> Model:
    build_arranged = partial(staging.arranged, build)
    return Model(
        "staging",
        build,
        (source,),
        "berlin_date",
        quarter_hourly=True,
        build_arranged=build_arranged,
    )


def _report_model(
    build: Callable[..., DataFrame], *upstream: str, time: str | None = None
) -> Model:
    return Model("report", build, upstream, time, stamped=True)


def _periodic_report_model(
    build: Callable[..., DataFrame], *upstream: str, time: str | None = None
) -> Model:
    return Model("report", build, upstream, time, stamped=True, periodic=True)


# Topological order: every model is listed after its dependencies.
MODELS: dict[str, Model] = {
    STAGED_GENERATION: _staging(staging.stage_generation, RAW_GENERATION),
    STAGED_CONSUMPTION: _staging(staging.stage_consumption, RAW_CONSUMPTION),
    STAGED_PRICES: _staging(staging.stage_prices, RAW_PRICES),
    "dim_energy_types": Model(
        "mart", marts.energy_type_dimension, (STAGED_GENERATION,)
    ),
    BALANCE: Model("mart", marts.energy_balance, STAGED_TABLES, "date"),
    MIX: Model(
        "mart",
        marts.energy_mix,
        STAGED_TABLES,
        time="berlin_date",
        quarter_hourly=True,
        then_by=("region_id", "timestamp_utc"),
        stamped=True,
        internal=("loaded_at",),
        build_arranged=marts.arranged_energy_mix,
    ),
    DAILY: _report_model(summaries.daily_summary, BALANCE),
    "rpt_hourly_summary": _report_model(summaries.hourly_summary, BALANCE),
    "rpt_daily_residual_load": _report_model(
        green_days.daily_residual_load, DAILY, time="date"
    ),
    "rpt_green_energy_kpi": _report_model(green_days.green_energy_kpi, DAILY),
    "rpt_residual_load_analysis": _report_model(
        green_days.residual_load_analysis, DAILY
    ),
    "rpt_hourly_distribution": _periodic_report_model(
        green_hours.hourly_distribution, BALANCE
    ),
    "rpt_residual_load_summary": _periodic_report_model(
        green_hours.residual_load_summary, BALANCE
    ),
    "rpt_top_greenest_days": _periodic_report_model(
        green_hours.top_greenest_days, BALANCE
    ),
    "rpt_greenest_day_detail": _periodic_report_model(
        green_hours.greenest_day_detail, BALANCE, STAGED_GENERATION
    ),
    "rpt_negative_price_analysis": _report_model(
        prices.negative_price_analysis, BALANCE
    ),
    "rpt_price_analysis": _report_model(prices.price_analysis, BALANCE),
    "rpt_price_correlation": _report_model(prices.price_correlation, BALANCE),
    "rpt_price_distribution": _periodic_report_model(
        prices.price_distribution, BALANCE
    ),
    "rpt_surplus_temporal_pattern": _report_model(
        surplus.surplus_temporal_pattern, BALANCE
    ),
    "rpt_monthly_surplus_distribution": _periodic_report_model(
        surplus.monthly_surplus_distribution, BALANCE
    ),
    "rpt_energy_mix_daily": _report_model(mix.energy_mix_daily, MIX),
    "rpt_renewable_trend": _report_model(mix.renewable_trend, MIX),
    "rpt_energy_production_stacked": _periodic_report_model(
        mix.energy_production_stacked,
        STAGED_GENERATION,
        STAGED_CONSUMPTION,
        time="date",
    ),
}


def raw_inputs(name: str) -> set[str]:
    """Return the raw tables that a model depends on, directly or transitively."""
    return (
        set().union(*map(raw_inputs, MODELS[name].reads)) if name in MODELS else {name}
    )


def compute_model(
    name: str, inputs: Mapping[str, DataFrame], period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute a model from ``inputs`` without materializing intermediate models.

    A periodic report's ``period`` filters the input timestamps, so it is pushed down to the scans.
    """
    if name in inputs:
        return inputs[name]
    model = MODELS[name]
    if not model.periodic:
        return model.build(
            *(compute_model(upstream, inputs) for upstream in model.reads)
        )
    in_period = in_local_period("timestamp_utc", period)
    filtered = {
        table_name: df.filter(in_period) if "timestamp_utc" in df.columns else df
        for table_name, df in inputs.items()
    }
    return model.build(
        *(compute_model(upstream, filtered) for upstream in model.reads), period
    )


def with_updated_at(df: DataFrame) -> DataFrame:
    """Add the ``updated_at`` audit column with the current timestamp."""
    return df.withColumn(UPDATED_AT_COLUMN, current_timestamp())


@dataclass(frozen=True)
class Warehouse:
    """The materialized models under one root folder.

    ``grain`` is the time partition granularity of the quarter-hourly tables, and ``period`` is the
    local date range that the periodic reports cover.
    """

    spark: SparkSession
    folder: str
    grain: str = DEFAULT_GRAIN
    period: Period = STUDY_PERIOD

    def table(self, name: str) -> Table:
        """Return the table that stores a model, configured with the model's layout."""
        model, layout = MODELS[name], Layout()
        if model.time:
            grain = self.grain if model.quarter_hourly else "year"
            layout = Layout.by_time(model.time, grain, model.then_by)
        return Table(self.spark, f"{self.folder}/{name}", layout)

    def read(self, name: str) -> DataFrame:
        """Read a materialized model without its ``updated_at`` and internal columns."""
        return self.table(name).read().drop(UPDATED_AT_COLUMN, *MODELS[name].internal)

    def rebuild(self, name: str, inputs: Mapping[str, DataFrame]) -> DataFrame:
        """Compute a model from ``inputs``, replace its table, and return it as ``read`` would."""
        model, table = MODELS[name], self.table(name)
        if model.build_arranged:
            df = model.build_arranged(
                *(compute_model(n, inputs) for n in model.reads), table.layout
            )
        else:
            df = compute_model(name, inputs, self.period)
        stored = table.replace(with_updated_at(df) if model.stamped else df)
        return stored.drop(UPDATED_AT_COLUMN, *model.internal)
