"""Regression of price on residual load, and a day-ahead price forecast based on residual load."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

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
from wattline.forecasting.linear import LABEL_COL, fit_median
from wattline.functions.numeric import or_zero
from wattline.operators.huber import fit_huber_regression

# Residual thresholds in EUR/MWh. Prices with residuals above the first are treated as spikes;
# residuals below the second are weighted equally in the forecast model.
SPIKE_THRESHOLD = 20.0
_HUBER_THRESHOLD = 5.0


def fit_price_response(
    balance: DataFrame, threshold: float = SPIKE_THRESHOLD
) -> DataFrame:
    """Fit a Huber regression of hourly price on residual load for each region."""
    coefficients = fit_huber_regression(
        balance, ["region_id"], "avg_residual_load_mwh", "avg_price_eur_mwh", threshold
    )
    return coefficients.withColumnRenamed("points", "hours")


def forecast_price(
    prices: DataFrame, consumption: DataFrame, split: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Train on the raw tables before ``split`` and predict the remaining hours, a day ahead.

    Price tracks tightness (the share of load not covered by wind and solar) and falls faster
    during oversupply (``glut``, or negative tightness). The model adjusts the baseline, the price
    24 hours earlier, for changes in both and for reversion to the recent mean price. The target
    hour's actual consumption is a proxy for the published forecast. All price inputs are lagged
    by at least 24 hours.
    """
    tightness = clip(avg("residual_load") / avg_valid_load(), -2, 1.5)
    demand = hourly(consumption, tightness=tightness, glut=clip(tightness, -2, 0))
    hourly_prices = hourly(prices, price=avg("price_eur_mwh")).join(
        demand, HOUR_KEY, "left"
    )

    lookback_fns = {
        "yesterday": lambda name: lag_hours(name, DAY),
        "last_day": lambda name: trailing_mean(name, DAY, ending=DAY),
        "last_week": lambda name: trailing_mean(name, WEEK, ending=DAY),
    }
    baseline = lag_hours("price", DAY)
    features = {
        f"{name}_since_{period}": or_zero(col(name) - lookback_fn(name))
        for name in ("tightness", "glut")
        for period, lookback_fn in lookback_fns.items()
    }
    for period in ("last_day", "last_week"):
        features[f"price_of_{period}"] = or_zero(
            lookback_fns[period]("price") - baseline
        )

    output_cols = [*HOUR_KEY, "actual_price", "baseline_price"]
    features_df = (
        with_lag_features(hourly_prices, baseline_price=baseline, **features)
        .withColumnRenamed("price", "actual_price")
        .withColumn(LABEL_COL, col("actual_price") - col("baseline_price"))
        .dropna(subset=[LABEL_COL])
    )
    train_df, test_df = train_test_split(
        features_df.select(*output_cols, *features, LABEL_COL), split
    )
    model = fit_median(train_df, list(features), _HUBER_THRESHOLD)
    predicted = col("baseline_price") + model.score()
    return test_df.select(*output_cols, predicted.alias("predicted_price"))
