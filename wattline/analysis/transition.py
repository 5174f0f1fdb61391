"""Analyses of changes in the generation mix over time and around policy events."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bool_or,
    col,
    count,
    dayofmonth,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
    year,
)

from wattline.functions.bitsets import count_distinct_small
from wattline.functions.calendar import lag_one_year, month_start, in_period
from wattline.functions.clock import (
    in_local_period,
    local_date,
    local_dates_pruning_filter,
)
from wattline.functions.columns import make_struct
from wattline.functions.numeric import (
    or_zero,
    percent,
    percent_change,
    round_half_up,
    sum_where,
)
from wattline.market import STEPS_PER_HOUR, STUDY_PERIOD, Period
from wattline.operators.blocks import with_neighbours
from wattline.operators.lookup import broadcast_if_small
from wattline.operators.ranking import with_rank
from wattline.session import checkpointed
from wattline.warehouse.current import (
    INSTANT_KEY,
    SERIES_KEY,
    current_generation,
    current_generation_values,
    current_prices,
)
from wattline.warehouse.marts import is_renewable

# The last nuclear plants closed on 15 April 2023. These are the one-month periods before and
# after that date, and the sources whose shares are compared between them.
BEFORE_NUCLEAR_EXIT = Period(date(2023, 3, 15), date(2023, 4, 14))
AFTER_NUCLEAR_EXIT = Period(date(2023, 4, 16), date(2023, 5, 15))
NUCLEAR_EXIT_SOURCES = (
    "nuclear",
    "lignite",
    "hard_coal",
    "fossil_gas",
    "wind_onshore",
    "photovoltaics",
)
COAL_SOURCES = ("lignite", "hard_coal")
COAL_EXIT_YEAR = 2030


def compare_generation_mix(
    generation: DataFrame,
    before: Period = BEFORE_NUCLEAR_EXIT,
    after: Period = AFTER_NUCLEAR_EXIT,
    sources: Sequence[str] = NUCLEAR_EXIT_SOURCES,
) -> DataFrame:
    """Compute each source's mean output and share among ``sources``, per region, in two periods.

    ``generation`` is wide, with one row per region and ``start_utc``. Periods use local dates.
    """
    is_before, is_after = (
        in_local_period("start_utc", period) for period in (before, after)
    )
    group_cols = ["region_id", "period"]
    period_total = F.sum("mean_mwh").over(Window.partitionBy(group_cols))
    return (
        generation.filter(is_before | is_after)
        .withColumn("period", when(is_before, "before").otherwise("after"))
        .groupBy(group_cols)
        .agg(*(avg(source).alias(source) for source in sources))
        .unpivot(group_cols, list(sources), "energy_type", "mean_mwh")
        .withColumn("share_pct", percent("mean_mwh", period_total))
    )


def _join_generation_prices(generation: DataFrame, prices: DataFrame) -> DataFrame:
    """Join generation to prices and add the local date, as in the mix mart but without load."""
    joined = current_generation_values(generation).join(
        current_prices(prices), INSTANT_KEY, "left"
    )
    return joined.withColumn("berlin_date", local_date("timestamp_utc"))


def event_impact(
    events: DataFrame, generation: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compare mean generation and price by energy type in the month before and after each event.

    The event date is excluded from both windows. The windows are pushed down to the scans as a
    few UTC range filters, and matching rows are aggregated by day before the join with events.
    """
    event_day = col("event_date")
    day = col("berlin_date")
    date_range = sequence(add_months(event_day, -1), add_months(event_day, 1))
    event_windows = broadcast_if_small(
        events.withColumn("berlin_date", explode(date_range))
        .filter(day != event_day)
        .select("event_id", day, (day > event_day).alias("is_after"))
    )
    dates = [
        window_date for (window_date,) in event_windows.select(day).distinct().collect()
    ]
    pruning_filter = local_dates_pruning_filter("timestamp_utc", dates)
    daily_totals = (
        _join_generation_prices(
            generation.filter(pruning_filter), prices.filter(pruning_filter)
        )
        .groupBy("region_id", "energy_type", day)
        .agg(
            count("*").alias("readings"),
            F.sum("generation_mwh").alias("energy"),
            count("price_eur_mwh").alias("prices"),
            F.sum("price_eur_mwh").alias("price_sum"),
        )
    )
    period_filters = {"before": ~col("is_after"), "after": col("is_after")}

    def build_mean_aggs(prefix: str, sum_col: str, count_col: str) -> list[Column]:
        return [
            try_divide(sum_where(cond, sum_col), sum_where(cond, count_col)).alias(
                f"{prefix}_{period}"
            )
            for period, cond in period_filters.items()
        ]

    return (
        daily_totals.join(event_windows, "berlin_date")
        .groupBy("event_id", "region_id", "energy_type")
        .agg(
            *(
                sum_where(cond, "readings").alias(f"intervals_{period}")
                for period, cond in period_filters.items()
            ),
            *build_mean_aggs("mean_mwh", "energy", "readings"),
            *build_mean_aggs("mean_price", "price_sum", "prices"),
        )
        .withColumn(
            "generation_change_pct", percent_change("mean_mwh_before", "mean_mwh_after")
        )
    )


def monthly_mix(generation: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute share, capture price and YoY share change per region, local month and energy type.

    The capture price is revenue divided by energy, using only intervals with a non-null price.
    """
    energy = col("generation_mwh")
    price = col("price_eur_mwh")
    capture_price = try_divide(
        F.sum(price * energy), sum_where(price.isNotNull(), energy)
    )
    monthly_total = F.sum(energy).over(Window.partitionBy("region_id", "month_start"))
    yoy_change = col("share_pct") - lag_one_year("share_pct", SERIES_KEY, "month_start")
    group_cols = ["region_id", "month_start", "energy_type"]
    return (
        _join_generation_prices(generation, prices)
        .withColumn("month_start", month_start("berlin_date"))
        .groupBy(group_cols)
        .agg(
            F.sum(energy).alias("generation_mwh"),
            capture_price.alias("capture_price_eur_mwh"),
        )
        .withColumn("share_pct", percent(energy, monthly_total))
        .select(*group_cols, energy, "share_pct", "capture_price_eur_mwh")
        .withColumn("share_change_points", yoy_change)
    )


def coal_phase_out(
    generation: DataFrame,
    exit_year: int = COAL_EXIT_YEAR,
    baseline: Period = STUDY_PERIOD,
    min_days: int = 7,
) -> DataFrame:
    """Compare each coal region's monthly coal share with a linear phase-out trajectory.

    The target falls from the ``baseline_month`` share to zero at the end of ``exit_year``. The
    baseline month is the first that begins in ``baseline``, has coal generation, and has readings
    on at least ``min_days`` days (by default a full weekly cycle). The target is null for earlier
    months and for regions without a baseline month. A positive ``points_behind_target`` means the
    coal share exceeds the target.
    """
    share = col("coal_share_pct")
    month = col("month_start")
    day = local_date("timestamp_utc")
    monthly_shares = (
        current_generation_values(generation)
        .groupBy("region_id", month_start(day).alias("month_start"))
        .agg(
            count_distinct_small(dayofmonth(day)).alias("covered_days"),
            sum_where(col("energy_type").isin(*COAL_SOURCES), "generation_mwh").alias(
                "coal_mwh"
            ),
            F.sum("generation_mwh").alias("total_mwh"),
        )
        .withColumn("coal_share_pct", percent("coal_mwh", "total_mwh"))
    )

    def months_until_exit(from_month: Column) -> Column:
        return greatest(
            12 * (exit_year - year(from_month)) + 13 - F.month(from_month), lit(0)
        )

    region_window = Window.partitionBy("region_id")
    baseline_month = col("start.month_start")
    is_eligible = (
        (share > 0) & (col("covered_days") >= min_days) & in_period(month, baseline)
    )
    baseline_stats = F.min(
        when(is_eligible, struct(month, share, "covered_days"))
    ).over(region_window)
    remaining_fraction = or_zero(
        try_divide(months_until_exit(month), months_until_exit(baseline_month))
    )
    target = when(
        month >= baseline_month, col("start.coal_share_pct") * remaining_fraction
    )
    return (
        monthly_shares.withColumns(
            {
                "start": baseline_stats,
                "has_coal": bool_or(share > 0).over(region_window),
            }
        )
        .filter("has_coal")
        .select(
            *monthly_shares.columns,
            baseline_month.alias("baseline_month"),
            col("start.covered_days").alias("baseline_days"),
            target.alias("target_share_pct"),
            (share - target).alias("points_behind_target"),
        )
    )


def yearly_peaks(generation: DataFrame) -> DataFrame:
    """Compute each series' peak sustained power per local year and its like-for-like growth.

    This is a proxy for installed capacity. A level is sustained if three consecutive quarter-hours
    reach it, so a single outlier can't set the peak. Ties resolve to the earliest timestamp.

    Output is seasonal, so growth compares only the calendar months present in both a year and its
    ``baseline_year``, the earliest prior year with any overlap. Growth is null without a baseline.
    """
    energy = col("generation_mwh")
    day = local_date("timestamp_utc")
    sustained_mw = STEPS_PER_HOUR * least("before", energy, "after")
    monthly_peaks = checkpointed(
        with_neighbours(
            current_generation_values(generation), SERIES_KEY, "timestamp_utc", energy
        )
        .dropna(subset=["before", "after"])
        .groupBy(*SERIES_KEY, year(day).alias("year"), F.month(day).alias("month"))
        .agg(
            F.min(
                make_struct(shortfall=-sustained_mw, instant=col("timestamp_utc"))
            ).alias("peak")
        )
        .withColumn("peak_mw", 0 - col("peak.shortfall"))
    )
    annual_peaks = monthly_peaks.groupBy(*SERIES_KEY, "year").agg(
        F.max("peak_mw").alias("peak_mw"),
        F.min("peak")["instant"].alias("peak_utc"),
        count("*").alias("covered_months"),
    )
    baseline_peaks = monthly_peaks.withColumnsRenamed(
        {"year": "baseline_year", "peak_mw": "baseline_mw"}
    )
    growth = (
        monthly_peaks.join(baseline_peaks.drop("peak"), [*SERIES_KEY, "month"])
        .filter(col("baseline_year") < col("year"))
        .groupBy(*SERIES_KEY, "year", "baseline_year")
        .agg(
            count("*").alias("compared_months"),
            percent_change(F.max("baseline_mw"), F.max("peak_mw")).alias("growth_pct"),
        )
        .groupBy(*SERIES_KEY, "year")
        .agg(
            inline(
                array(F.min(struct("baseline_year", "compared_months", "growth_pct")))
            )
        )
    )
    return annual_peaks.join(growth, [*SERIES_KEY, "year"], "left")


def renewable_benchmark(generation: DataFrame) -> DataFrame:
    """Rank regions by renewable share per local year and compute growth in percentage points.

    Ranks and growth use the rounded share, so equal displayed values get the same rank. No step
    shuffles all of a year's regions into a single partition.
    """
    share = col("renewable_share_pct")
    year_with_share = when(share.isNotNull(), col("year"))
    first_share = min_by(share, year_with_share).over(Window.partitionBy("region_id"))
    yearly_shares = checkpointed(
        current_generation(generation)
        .groupBy("region_id", year(local_date("timestamp_utc")).alias("year"))
        .agg(
            F.sum("generation_mwh").alias("total_mwh"),
            sum_where(is_renewable(), "generation_mwh").alias("renewable_mwh"),
        )
        .withColumn(
            "renewable_share_pct", round_half_up(percent("renewable_mwh", "total_mwh"))
        )
    )
    overall_shares = yearly_shares.groupBy("year").agg(
        percent(F.sum("renewable_mwh"), F.sum("total_mwh")).alias(
            "all_regions_share_pct"
        )
    )
    return (
        with_rank(yearly_shares, ["year"], "renewable_share_pct", "share_rank")
        .withColumn("growth_points", round_half_up(share - first_share))
        .join(broadcast_if_small(overall_shares), "year")
        .select(
            *yearly_shares.columns,
            "share_rank",
            "growth_points",
            "all_regions_share_pct",
        )
    )
