"""Reports on green days, built from the daily summary.

The ``renewable_share`` columns hold the net balance (generation minus load) as a percentage of
load. The name is kept because the dashboards depend on it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    stddev_samp,
    try_divide,
    when,
)

from wattline.functions.calendar import FULL_CALENDAR, month_name, year_month
from wattline.functions.columns import flag
from wattline.functions.numeric import percent, round_half_up, rounded_percent
from wattline.warehouse.reports.terms import DAY_KEY, is_green_day, net_balance

_RATIO_DIGITS = 4


def daily_residual_load(daily: DataFrame) -> DataFrame:
    """Derive net balance metrics and a green-day flag from the daily summary."""
    return daily.select(
        *DAY_KEY,
        *FULL_CALENDAR,
        "total_generation_mwh",
        "total_grid_load_mwh",
        round_half_up(net_balance()).alias("balance_gap_mwh"),
        "surplus_hours",
        "deficit_hours",
        "surplus_pct",
        round_half_up("avg_supply_ratio").alias("avg_supply_ratio"),
        "renewable_sufficient_hours",
        "renewable_sufficient_pct",
        flag(is_green_day()).alias("is_green_sufficient"),
        rounded_percent(net_balance(), "total_grid_load_mwh").alias(
            "renewable_share_pct"
        ),
        "avg_price_eur_mwh",
        "min_price_eur_mwh",
        "max_price_eur_mwh",
        "negative_price_hours",
    )


def green_energy_kpi(daily: DataFrame) -> DataFrame:
    """Return two KPI rows per region: one for the full period and one for its latest year.

    Metrics that don't apply to a row are null. Both rows are computed in one pass over yearly sums.
    """
    avg_inputs = {
        "avg_renewable_share_pct": percent(net_balance(), "total_grid_load_mwh"),
        "avg_balance_gap_mwh": net_balance(),
        "avg_price_eur_mwh": col("avg_price_eur_mwh"),
    }
    yearly_totals = daily.groupBy("region_id", "year").agg(
        count("*").alias("days"),
        count_if(is_green_day()).alias("green_days"),
        *(F.sum(expr).alias(f"{name}_sum") for name, expr in avg_inputs.items()),
        *(count(expr).alias(f"{name}_count") for name, expr in avg_inputs.items()),
    )
    latest_days = max_by("days", "year")
    latest_green_days = max_by("green_days", "year")
    metrics_by_type = {
        "FULL_PERIOD": {
            "total_days": F.sum("days"),
            "green_sufficient_days": F.sum("green_days"),
            "green_sufficient_pct": rounded_percent(F.sum("green_days"), F.sum("days")),
            **{
                name: round_half_up(
                    try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count"))
                )
                for name in avg_inputs
            },
        },
        "LATEST_YEAR": {
            "days_in_period": latest_days,
            "green_days_in_period": latest_green_days,
            "green_pct_in_period": rounded_percent(latest_green_days, latest_days),
        },
    }
    region_kpis = yearly_totals.groupBy("region_id").agg(
        *(
            expr.alias(name)
            for group in metrics_by_type.values()
            for name, expr in group.items()
        )
    )
    return region_kpis.withColumn(
        "metric_type", explode(lit(list(metrics_by_type)))
    ).select(
        "region_id",
        "metric_type",
        *(
            when(col("metric_type") == metric_type, col(name)).alias(name)
            for metric_type, group in metrics_by_type.items()
            for name in group
        ),
    )


def residual_load_analysis(daily: DataFrame) -> DataFrame:
    """Aggregate green days, net balance and prices per region, by year and by month in one table.

    Daily ratios are rounded before aggregation, so the results match the daily report.
    The min and max ratios and the price standard deviation are populated for yearly rows only.
    """
    daily_metrics = daily.select(
        "region_id",
        "year",
        "month",
        is_green_day().alias("is_green"),
        try_divide(net_balance(), col("total_grid_load_mwh")).alias("exact_ratio"),
        col("avg_price_eur_mwh").alias("price"),
    )
    ratio = round_half_up("exact_ratio", _RATIO_DIGITS)
    month_key = ["region_id", "year", "month"]
    period_metrics = daily_metrics.groupingSets(
        [month_key[:2], month_key], *month_key
    ).agg(
        count("*").alias("total_days"),
        count_if("is_green").alias("green_sufficient_days"),
        avg(round_half_up(100 * col("exact_ratio"))).alias("avg_share"),
        avg(ratio).alias("avg_ratio"),
        F.min(ratio).alias("min_ratio"),
        F.max(ratio).alias("max_ratio"),
        avg("price").alias("avg_price"),
        stddev_samp("price").alias("stddev_price"),
    )
    is_yearly = col("month").isNull()
    return period_metrics.select(
        "region_id",
        when(is_yearly, "YEARLY").otherwise("MONTHLY").alias("report_type"),
        year_month("year", "month").alias("period"),
        col("year").cast("string").alias("year_str"),
        when(is_yearly, "Full Year").otherwise(month_name("month")).alias("month_name"),
        col("month").alias("month_num"),
        "total_days",
        "green_sufficient_days",
        rounded_percent("green_sufficient_days", "total_days").alias(
            "green_sufficient_pct"
        ),
        round_half_up("avg_share").alias("avg_renewable_share_pct"),
        round_half_up("avg_ratio", _RATIO_DIGITS).alias("avg_residual_ratio"),
        when(is_yearly, col("min_ratio")).alias("min_residual_ratio"),
        when(is_yearly, col("max_ratio")).alias("max_residual_ratio"),
        round_half_up("avg_price").alias("avg_price_eur_mwh"),
        when(is_yearly, round_half_up("stddev_price")).alias("stddev_price_eur_mwh"),
    )
