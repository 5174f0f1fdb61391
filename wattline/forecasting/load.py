"""Day-ahead forecast of hourly grid load.

Load has daily and weekly seasonality, so the model predicts the relative change from the same
hour on the previous day. A relative target lets one model cover regions of any size, including
regions absent from the training data.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, dayofweek, try_divide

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
    with_lag_features,
)
from wattline.forecasting.linear import LABEL_COL, fit_median
from wattline.functions.calendar import DAY_NAMES
from wattline.functions.clock import local_date
from wattline.functions.columns import flag
from wattline.functions.numeric import or_zero

_RELATIVE_HUBER_THRESHOLD = 0.01


def forecast_load(consumption: DataFrame, split: datetime = DEFAULT_SPLIT) -> DataFrame:
    """Train on raw consumption before ``split`` and predict the remaining hours, 24 hours ahead.

    Only hours with both an actual load and a baseline (the load 24 hours earlier) are returned.
    Predictions fall back to the baseline if there is no training data.
    """
    hourly_load = with_lag_features(
        hourly(consumption, actual_load=avg("grid_load"), plausible=avg_valid_load()),
        baseline_load=lag_hours("actual_load", DAY),
        yesterday=lag_hours("plausible", DAY),
        last_week=lag_hours("plausible", WEEK),
    ).dropna(subset=["actual_load", "baseline_load"])

    baseline = col("baseline_load")
    scale = coalesce("yesterday", F.abs(baseline))

    def relative_change(load_col: str) -> Column:
        return or_zero(clip(try_divide(col(load_col) - baseline, scale), -2, 2))

    weekday = dayofweek(local_date("hour_utc"))
    has_weekly_lag = col("last_week").isNotNull()
    days = list(enumerate(DAY_NAMES, start=1))
    features = {
        "glitch": relative_change("yesterday"),
        "to_last_week": relative_change("last_week"),
        **{name: flag(weekday == number) for number, name in days},
        # The weekly lag already captures part of the day-of-week effect.
        **{
            f"{name}_with_week": flag(has_weekly_lag & (weekday == number))
            for number, name in days
        },
    }
    output_cols = [*HOUR_KEY, "actual_load", "baseline_load"]
    features_df = hourly_load.withColumns(
        {**features, "scale": scale, LABEL_COL: relative_change("actual_load")}
    )
    train_df, test_df = train_test_split(
        features_df.select(*output_cols, *features, "scale", LABEL_COL), split
    )
    model = fit_median(train_df, list(features), _RELATIVE_HUBER_THRESHOLD)
    predicted = baseline + col("scale") * model.score()
    return test_df.select(*output_cols, predicted.alias("predicted_load"))
