"""Reports on the hours in which wind and solar covered demand, built from the hourly balance.

The dashboards convert green row counts to hours as if each row were a quarter-hour, so
``rows_per_hour`` defaults to 4. Pass 1 to get actual hours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_if,
    desc,
    lit,
    map_from_entries,
    month,
    struct,
    year,
)

from wattline.functions.calendar import day_name, pad_two_digits, in_period
from wattline.functions.clock import (
    local_hour,
    local_midnight_utc,
    local_dates_pruning_filter,
)
from wattline.functions.numeric import (
    avg_where,
    percent,
    round_half_up,
    rounded_percent,
)
from wattline.market import HOURS_PER_DAY, STEPS_PER_HOUR, STUDY_PERIOD, Period
from wattline.operators.lookup import LookupTable
from wattline.operators.ranking import top_n_per_group
from wattline.warehouse.reports.terms import (
    DAY_KEY,
    green_flag,
    hourly_price,
    is_green_hour,
)


def hourly_distribution(balance: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Return each region's hour-of-day profile of renewable coverage, load, generation and prices.

    A day has at most one row per hour, so the row count for an hour equals its day count.
    """
    row_count = F.count("*")
    green_count = count_if(is_green_hour())
    green_price = round_half_up(avg_where(is_green_hour(), hourly_price()))
    non_green_price = round_half_up(avg_where(~is_green_hour(), hourly_price()))
    hourly = balance.filter(in_period("date", period)).withColumnRenamed(
        "hour_berlin", "hour"
    )
    return hourly.groupBy("region_id", "hour").agg(
        pad_two_digits("hour").alias("hour_str"),
        row_count.alias("total_intervals"),
        green_count.alias("green_sufficient_intervals"),
        (row_count - green_count).alias("non_green_intervals"),
        rounded_percent(green_count, row_count).alias("green_sufficient_pct"),
        round_half_up(avg("avg_residual_load_mwh")).alias("avg_residual_load_mwh"),
        round_half_up(avg("total_grid_load_mwh")).alias("avg_grid_load_mwh"),
        round_half_up(avg("total_generation_mwh")).alias("avg_generation_mwh"),
        green_price.alias("avg_price_green"),
        non_green_price.alias("avg_price_non_green"),
        round_half_up(non_green_price - green_price).alias(
            "price_diff_non_green_vs_green"
        ),
        green_count.alias("green_days"),
        row_count.alias("total_days"),
        rounded_percent(green_count, row_count).alias("green_days_pct"),
    )


def residual_load_summary(
    balance: DataFrame,
    period: Period = STUDY_PERIOD,
    rows_per_hour: int = STEPS_PER_HOUR,
) -> DataFrame:
    """Summarize how often wind and solar covered demand in the period, with one row per region."""
    daily_counts = (
        balance.filter(in_period("date", period))
        .groupBy(DAY_KEY)
        .agg(F.count("*").alias("rows"), count_if(is_green_hour()).alias("green_rows"))
    )
    day_count = F.count("*")
    row_count = F.sum("rows")
    green_count = F.sum("green_rows")
    days_with_green_hours = count_if(col("green_rows") > 0)
    return daily_counts.groupBy("region_id").agg(
        lit(f"{period.start.year}-{period.end.year}").alias("period"),
        day_count.alias("total_days"),
        row_count.alias("total_15min_intervals"),
        green_count.alias("green_sufficient_intervals"),
        rounded_percent(green_count, row_count).alias("green_sufficient_pct"),
        round_half_up(green_count / day_count / rows_per_hour).alias(
            "avg_green_hours_per_day"
        ),
        round_half_up(HOURS_PER_DAY * green_count / row_count).alias(
            "avg_green_hours_per_day_v2"
        ),
        days_with_green_hours.alias("days_with_some_green_hours"),
        rounded_percent(days_with_green_hours, day_count).alias("days_with_green_pct"),
        F.min("date").alias("period_start_date"),
        F.max("date").alias("period_end_date"),
    )


def top_greenest_days(
    balance: DataFrame,
    period: Period = STUDY_PERIOD,
    rows_per_hour: int = STEPS_PER_HOUR,
    count: int = 10,
) -> DataFrame:
    """Return each region's top ``count`` days by green hours, breaking ties by earliest date."""
    green_count = count_if(is_green_hour())
    metrics = {
        "green_sufficient_hours": green_count / rows_per_hour,
        "green_sufficient_pct": percent(green_count, F.count("*")),
        "avg_renewable_share_pct": avg(
            percent("balance_gap_mwh", "total_grid_load_mwh")
        ),
        "avg_grid_load_mwh": avg("total_grid_load_mwh"),
        "total_generation_mwh": F.sum("total_generation_mwh"),
        "total_surplus_mwh": F.sum("balance_gap_mwh"),
        "avg_price_eur_mwh": avg(hourly_price()),
    }
    daily = (
        balance.filter(in_period("date", period))
        .groupBy(DAY_KEY)
        .agg(
            green_count.alias("green_rows"),
            *(expr.alias(name) for name, expr in metrics.items()),
        )
    )
    order_by = [desc("green_rows"), "date"]
    return top_n_per_group(daily, ["region_id"], order_by, count, "green_rank").select(
        "region_id",
        "green_rank",
        "date",
        year("date").alias("year"),
        month("date").alias("month"),
        col("date").cast("string").alias("date_str"),
        day_name("date").alias("day_name"),
        *(round_half_up(name).alias(name) for name in metrics),
    )


def _greenest_days(balance: DataFrame, rows_per_hour: int) -> DataFrame:
    """Return each region's greenest day with its totals, UTC bounds and a map of hourly metrics."""
    green_count = count_if(is_green_hour())
    hour_metrics = struct("total_grid_load_mwh", "balance_gap_mwh", green_flag())
    daily = balance.groupBy(DAY_KEY).agg(
        (green_count / rows_per_hour).alias("day_green_hours"),
        percent(green_count, F.count("*")).alias("day_green_pct"),
        F.sum("total_generation_mwh").alias("day_total_generation"),
        F.sum("balance_gap_mwh").alias("day_total_surplus"),
        map_from_entries(collect_list(struct("hour_berlin", hour_metrics))).alias(
            "hours"
        ),
    )
    greenest = top_n_per_group(
        daily, ["region_id"], [desc("day_green_pct"), "date"], 1, "rank"
    )
    return greenest.withColumns(
        {
            "from_utc": local_midnight_utc("date"),
            "until_utc": local_midnight_utc(col("date") + 1),
        }
    )


def greenest_day_detail(
    balance: DataFrame,
    generation: DataFrame,
    period: Period = STUDY_PERIOD,
    rows_per_hour: int = STEPS_PER_HOUR,
) -> DataFrame:
    """Return generation by hour and type for each region's day with the highest green-hour share.

    The few dates selected across all regions are pushed down to the scan of ``generation``.
    """
    timestamp = col("timestamp_utc")
    greenest_days = _greenest_days(
        balance.filter(in_period("date", period)), rows_per_hour
    )
    day_lookup = LookupTable(greenest_days, ["region_id"])
    dates = [day for (day,) in day_lookup.entries.select("date").distinct().collect()]
    pruned = generation.filter(local_dates_pruning_filter(timestamp, dates))
    readings = pruned.select("region_id", timestamp, "energy_type", "generation_mwh")
    hourly_by_type = (
        day_lookup.join_to(readings, "inner")
        .filter((timestamp >= col("from_utc")) & (timestamp < col("until_utc")))
        .groupBy("region_id", local_hour(timestamp).alias("hour"), "energy_type")
        .agg(F.sum("generation_mwh").alias("generation_mwh"))
    )
    hour_metrics = col("hours")[col("hour")]
    day_totals = (
        "day_green_hours",
        "day_green_pct",
        "day_total_generation",
        "day_total_surplus",
    )
    return hourly_by_type.join(day_lookup.entries, "region_id").select(
        *DAY_KEY,
        col("date").cast("string").alias("date_str"),
        "hour",
        pad_two_digits("hour").alias("hour_str"),
        "energy_type",
        round_half_up("generation_mwh").alias("generation_mwh"),
        round_half_up(hour_metrics["total_grid_load_mwh"]).alias("grid_load_mwh"),
        round_half_up(hour_metrics["balance_gap_mwh"]).alias("surplus_mwh"),
        hour_metrics["green_flag"].alias("green_flag"),
        *(round_half_up(name).alias(name) for name in day_totals),
    )
