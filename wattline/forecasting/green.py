"""Twelve-hour-ahead forecast of whether wind and solar will cover demand."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    dayofweek,
    dayofyear,
    greatest,
    hour,
    lit,
    signum,
)

from wattline.forecasting.history import (
    DAY,
    DEFAULT_SPLIT,
    HOUR_KEY,
    WEEK,
    clip,
    lag_hours,
    hourly,
    avg_valid_load,
    train_test_split,
    trailing_mean,
    with_lag_features,
)
from wattline.forecasting.linear import LABEL_COL, fit_logistic
from wattline.functions.clock import local_date
from wattline.functions.columns import flag

HORIZON_HOURS = 12

_SOLAR_NOON_UTC = 11
_MIDSUMMER_DAY = 172
_WEEKEND_DAYS = (1, 7)


def _calendar_features() -> dict[str, Column]:
    daily_cycle = cos((hour("hour_utc") - _SOLAR_NOON_UTC) * (math.tau / DAY))
    annual_cycle = cos((dayofyear("hour_utc") - _MIDSUMMER_DAY) * (math.tau / 365.25))
    solar_proxy = greatest(daily_cycle, lit(0.0))
    return {
        "daytime": daily_cycle,
        "sun": solar_proxy,
        "summer": annual_cycle,
        "summer_daytime": annual_cycle * daily_cycle,
        "weekend": flag(dayofweek(local_date("hour_utc")).isin(*_WEEKEND_DAYS)),
    }


def forecast_green_hours(
    consumption: DataFrame, split_time: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Train on raw consumption before ``split_time`` and predict probabilities for later hours.

    Weather is autocorrelated and solar output is periodic, so the features include the latest
    known residual load ratio (``tightness``, residual load divided by load), its value at the same
    hour on previous days, and proxies for solar position. Using ratios makes the model independent
    of region size.
    """
    residual = avg("residual_load")
    residual_ratio = coalesce(
        clip(residual / avg_valid_load(), -2, 1.5), signum(residual) / 2
    )
    latest_ratio = lag_hours("tightness", HORIZON_HOURS)
    lag_features = {
        "latest": latest_ratio,
        "just_before": lag_hours("tightness", HORIZON_HOURS + 2),
        "day_before_latest": lag_hours("tightness", HORIZON_HOURS + DAY),
        "yesterday": lag_hours("tightness", DAY),
        "two_days_ago": lag_hours("tightness", 2 * DAY),
        "last_day": trailing_mean("tightness", DAY, ending=HORIZON_HOURS),
        "last_week": trailing_mean("tightness", WEEK, ending=HORIZON_HOURS),
    }
    features = {
        name: coalesce(value, lag_features["last_day"])
        for name, value in lag_features.items()
    }
    features |= _calendar_features()

    hourly_df = hourly(
        consumption, is_green=residual < 0, tightness=residual_ratio
    ).dropna()
    examples = (
        with_lag_features(hourly_df, is_example=latest_ratio.isNotNull(), **features)
        .filter("is_example")
        .select(
            *HOUR_KEY,
            "is_green",
            *features,
            col("is_green").cast("double").alias(LABEL_COL)
        )
    )
    train_df, test_df = train_test_split(examples, split_time)
    model = fit_logistic(train_df, list(features))
    return test_df.select(
        *HOUR_KEY, "is_green", model.probability().alias("green_probability")
    )
