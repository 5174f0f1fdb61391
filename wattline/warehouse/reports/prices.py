"""Price reports built from the hourly balance. Null prices never match a price condition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    row_number,
    stddev_samp,
    when,
)

from wattline.functions.calendar import (
    FULL_CALENDAR,
    SHORT_CALENDAR,
    calendar_columns,
    in_period,
)
from wattline.functions.columns import ColumnOrName, as_column, bucketize
from wattline.functions.numeric import avg_where, rounded_percent
from wattline.market import (
    EXTREME_HIGH_PRICE,
    EXTREME_NEGATIVE_PRICE,
    STUDY_PERIOD,
    Period,
)
from wattline.warehouse.reports.terms import (
    DAY_KEY,
    green_flag,
    hourly_price,
    is_green_hour,
    is_surplus_hour,
    percent_of_day,
)

# Upper bounds (EUR/MWh) for the fine-grained price tiers and for low and extreme surplus prices.
FINE_PRICE_TIERS = {"negative": 0, "very_low": 30, "low": 50, "medium": 80, "high": 120}
LOW_SURPLUS_PRICE = -50
EXTREME_SURPLUS_PRICE = -150

_NOON = 12


def negative_price_analysis(balance: DataFrame) -> DataFrame:
    """Summarise negative prices by region and day: count, magnitude, timing and surplus overlap."""
    price = hourly_price()
    is_surplus = is_surplus_hour()
    is_negative = price < 0
    is_morning = col("hour_berlin") < _NOON
    is_low_price = (price >= EXTREME_SURPLUS_PRICE) & (price < LOW_SURPLUS_PRICE)
    negative_hours = count_if(is_negative)
    extreme_hours = count_if(price < EXTREME_NEGATIVE_PRICE)
    negative_surplus_hours = count_if(is_negative & is_surplus)

    def when_price_negative(value: ColumnOrName) -> Column:
        return when(is_negative, as_column(value))

    return balance.groupBy(DAY_KEY).agg(
        *calendar_columns("date", SHORT_CALENDAR),
        negative_hours.alias("negative_price_hours"),
        percent_of_day(negative_hours).alias("negative_price_pct"),
        extreme_hours.alias("extreme_negative_price_hours"),
        percent_of_day(extreme_hours).alias("extreme_negative_price_pct"),
        F.min(when_price_negative(price)).alias("min_negative_price"),
        avg(when_price_negative(price)).alias("avg_negative_price"),
        F.max(when_price_negative(price)).alias("max_negative_price"),
        avg(when_price_negative("supply_ratio")).alias(
            "avg_supply_ratio_negative_price"
        ),
        negative_surplus_hours.alias("negative_price_in_surplus_hours"),
        rounded_percent(negative_surplus_hours, negative_hours).alias(
            "negative_price_in_surplus_pct"
        ),
        count_if(is_surplus & (price >= LOW_SURPLUS_PRICE)).alias(
            "surplus_high_price_hours"
        ),
        count_if(is_surplus & is_low_price).alias("surplus_low_price_hours"),
        count_if(is_surplus & (price < EXTREME_SURPLUS_PRICE)).alias(
            "surplus_extreme_price_hours"
        ),
        count_if(is_negative & is_morning).alias("negative_price_morning_hours"),
        count_if(is_negative & ~is_morning).alias("negative_price_evening_hours"),
        avg(price).alias("avg_daily_price"),
        stddev_samp(price).alias("stddev_daily_price"),
        avg(when_price_negative("avg_residual_load_mwh")).alias(
            "avg_residual_load_negative_price"
        ),
        F.min(when_price_negative("avg_residual_load_mwh")).alias(
            "min_residual_load_negative_price"
        ),
    )


def price_analysis(balance: DataFrame) -> DataFrame:
    """Return hourly prices with their daily rank and deviation from the monthly average.

    Null prices rank as the cheapest. Ties are broken by the earliest hour.
    """
    price = hourly_price()
    month_window = Window.partitionBy("region_id", "year", "month")
    # Include the monthly partition keys so the daily windows reuse the monthly window's shuffle.
    day_window = Window.partitionBy("region_id", "year", "month", "date")

    def rank_within_day(sort_order: Column) -> Column:
        return row_number().over(day_window.orderBy(sort_order, "hour_berlin"))

    return balance.withColumn(
        "monthly_avg_price", avg(price).over(month_window)
    ).select(
        *DAY_KEY,
        "hour_berlin",
        *calendar_columns("date", FULL_CALENDAR),
        "avg_price_eur_mwh",
        "min_price_eur_mwh",
        "max_price_eur_mwh",
        rank_within_day(price.desc_nulls_last()).alias("daily_price_rank_high"),
        rank_within_day(price.asc_nulls_first()).alias("daily_price_rank_low"),
        "monthly_avg_price",
        (price - col("monthly_avg_price")).alias("price_vs_monthly_avg"),
        bucketize(price, FINE_PRICE_TIERS, "very_high").alias("price_tier"),
        "negative_price_blocks",
    )


def price_correlation(balance: DataFrame) -> DataFrame:
    """Compare prices in surplus and deficit hours by region and day.

    Also reports renewable coverage and the number of hours with extreme prices.
    """
    price = hourly_price()
    is_surplus = is_surplus_hour()
    green_hours = count_if(is_green_hour())
    negative_hours = count_if(price < 0)
    surplus_price = avg_where(is_surplus, price)
    deficit_price = avg_where(~is_surplus, price)
    price_diff_pct = rounded_percent(surplus_price - deficit_price, deficit_price)
    return balance.groupBy(DAY_KEY).agg(
        *calendar_columns("date", SHORT_CALENDAR),
        (green_hours / count("*")).alias("renewable_share_above_demand"),
        stddev_samp("avg_residual_load_mwh").alias("stddev_residual_load"),
        avg(price).alias("avg_price_eur_mwh"),
        F.min(price).alias("min_price_eur_mwh"),
        F.max(price).alias("max_price_eur_mwh"),
        stddev_samp(price).alias("stddev_price_eur_mwh"),
        avg("supply_ratio").alias("avg_supply_ratio"),
        count_if(is_surplus).alias("surplus_hours_count"),
        count_if(~is_surplus).alias("deficit_hours_count"),
        surplus_price.alias("avg_price_surplus_hours"),
        deficit_price.alias("avg_price_deficit_hours"),
        price_diff_pct.alias("price_diff_pct_surplus_vs_deficit"),
        negative_hours.alias("negative_price_hours"),
        percent_of_day(negative_hours).alias("negative_price_pct"),
        count_if(price < EXTREME_NEGATIVE_PRICE).alias("extreme_negative_price_hours"),
        count_if(price > EXTREME_HIGH_PRICE).alias("extreme_high_price_hours"),
        green_hours.alias("renewable_sufficient_hours"),
        percent_of_day(green_hours).alias("renewable_sufficient_pct"),
    )


def price_distribution(balance: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Return hourly price, load, generation and flags for a scatter plot, excluding null prices.

    Despite its name, ``renewable_share_pct`` is total generation as a percentage of load.
    """
    return balance.filter(
        in_period("date", period) & hourly_price().isNotNull()
    ).select(
        *DAY_KEY,
        col("hour_berlin").alias("hour"),
        col("date").cast("string").alias("date_str"),
        "year",
        "month",
        hourly_price().alias("price_eur_mwh"),
        col("total_grid_load_mwh").alias("grid_load_mwh"),
        col("total_generation_mwh").alias("generation_mwh"),
        col("balance_gap_mwh").alias("surplus_mwh"),
        "is_surplus",
        when(is_surplus_hour(), "Surplus")
        .otherwise("Non-Surplus")
        .alias("surplus_flag"),
        col("avg_residual_load_mwh").alias("residual_load_mwh"),
        green_flag(),
        rounded_percent("total_generation_mwh", "total_grid_load_mwh").alias(
            "renewable_share_pct"
        ),
    )
