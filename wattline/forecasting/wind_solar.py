"""Hour-ahead forecast of wind and solar generation at 15-minute resolution.

Wind changes gradually, so its model weights recent readings, using their median to suppress
outliers. The solar model also scales the recent level by solar elevation at the target time and
adds the previous day's change. Both predict the change from the last known reading, normalized by
the series' level, so they generalize to regions of any size, including unseen ones.
"""

import math
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    cos,
    dayofyear,
    floor,
    get,
    greatest,
    lit,
    sin,
    size,
    sort_array,
    try_divide,
    when,
)

from wattline.forecasting.history import DEFAULT_SPLIT, clip
from wattline.forecasting.linear import LABEL_COL, fit_median
from wattline.functions.clock import (
    SECONDS_PER_DAY,
    epoch_seconds,
    instant,
    interval_since_epoch,
)
from wattline.functions.numeric import or_zero
from wattline.market import WIND_AND_SOLAR
from wattline.operators.blocks import (
    IS_OWN_BLOCK_COLUMN,
    BLOCK_COLUMN,
    assign_overlapping_blocks,
)
from wattline.session import checkpointed, run_concurrently
from wattline.warehouse.current import SERIES_KEY, current_generation_values

# Lag offsets, in minutes, of the readings used as model inputs.
_RECENT_LAGS = (60, 75, 90, 105, 120)
_YESTERDAY_LAGS = (1425, 1440, 1455)
_YESTERDAY_RECENT_LAGS = (1500, 1515, 1530)
# Latitude and solar noon (as a fraction of the UTC day) at the center of the market area.
_LATITUDE = math.radians(51)
_SOLAR_NOON = 11.3 / 24
_RELATIVE_HUBER_THRESHOLD = 0.01


def forecast_wind_and_solar(
    generation: DataFrame, split: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Train on staged generation before ``split`` and predict remaining readings an hour ahead.

    Only readings with a baseline (the same series' value exactly one hour earlier) are returned.
    Predictions fall back to the baseline if there is no training data.
    """
    wind_solar_df = generation.filter(col("energy_type").isin(*WIND_AND_SOLAR))
    baseline = col("baseline_mwh")
    level = col("level")
    scale = col("scale")

    def relative_change(value: Column) -> Column:
        return or_zero(clip(try_divide(value - baseline, scale), -12, 12))

    features = {
        f"to_{name}": relative_change(prediction)
        for name, prediction in _baseline_predictions().items()
    }
    output_cols = [*SERIES_KEY, "timestamp_utc", "actual_mwh", "baseline_mwh"]
    features_df = checkpointed(
        _with_lag_features(current_generation_values(wind_solar_df))
        .withColumn(
            "scale", greatest(F.abs(level), F.abs("yesterday"), F.abs(baseline) / 10)
        )
        .withColumns({**features, LABEL_COL: relative_change(col("actual_mwh"))})
        .select(*output_cols, *features, "scale", LABEL_COL)
    )
    is_train = col("timestamp_utc") < instant(split)
    is_solar = col("energy_type") == "photovoltaics"
    train_df = features_df.filter(is_train & (scale > 0))
    fit = partial(
        fit_median, features=list(features), small_error=_RELATIVE_HUBER_THRESHOLD
    )
    solar_model, wind_model = run_concurrently(
        train_df.sparkSession,
        [
            partial(fit, train_df.filter(condition))
            for condition in (is_solar, ~is_solar)
        ],
    )
    predicted = baseline + scale * when(is_solar, solar_model.score()).otherwise(
        wind_model.score()
    )
    return features_df.filter(~is_train).select(
        *output_cols, predicted.alias("predicted_mwh")
    )


def _baseline_predictions() -> dict[str, Column]:
    """Return the naive forecasts from which the model features are derived."""
    level, yesterday, yesterday_level = map(col, ("level", "yesterday", "level_then"))
    elevation_ratio = (_solar_elevation_sine(0) + 0.02) / (
        _solar_elevation_sine(75) + 0.02
    )
    solar_estimate = level * clip(elevation_ratio, 0, 5)
    weather_ratio = coalesce(clip(try_divide(level, yesterday_level), 0, 3), lit(1))
    return {
        "level": level,
        **{
            f"at_{lag}": clip(_lag_column(lag), level / 2, 2 * level)
            for lag in _RECENT_LAGS
        },
        "by_sun": solar_estimate,
        "by_yesterday": coalesce(yesterday * weather_ratio, solar_estimate),
        "with_change": greatest(
            coalesce(level + yesterday - yesterday_level, solar_estimate), lit(0)
        ),
    }


def _with_lag_features(readings: DataFrame) -> DataFrame:
    """Add time-based lag features within overlapping blocks, dropping rows without a baseline."""
    window = Window.partitionBy(*SERIES_KEY, BLOCK_COLUMN).orderBy("_micros")
    lags = (*_RECENT_LAGS, *_YESTERDAY_LAGS, *_YESTERDAY_RECENT_LAGS)

    def value_at_lag(minutes: int) -> Column:
        offset = -minutes * 60_000_000
        return F.max("generation_mwh").over(window.rangeBetween(offset, offset))

    lookback = timedelta(minutes=max(lags))
    block_length = timedelta(days=30)
    micros = interval_since_epoch("timestamp_utc").cast("decimal(20, 6)") * 1_000_000
    return (
        assign_overlapping_blocks(
            readings, "timestamp_utc", look_back=lookback, length=block_length
        )
        .withColumn("_micros", micros.cast("long"))
        .withColumns({f"back_{minutes}": value_at_lag(minutes) for minutes in lags})
        .filter(col(IS_OWN_BLOCK_COLUMN) & _lag_column(60).isNotNull())
        .withColumns(
            {
                "actual_mwh": col("generation_mwh"),
                "baseline_mwh": _lag_column(60),
                "level": _median_of_lags(_RECENT_LAGS[:3]),
                "yesterday": _median_of_lags(_YESTERDAY_LAGS),
                "level_then": _median_of_lags(_YESTERDAY_RECENT_LAGS),
            }
        )
    )


def _lag_column(minutes: int) -> Column:
    return col(f"back_{minutes}")


def _median_of_lags(lags: tuple[int, ...]) -> Column:
    """Return the lower median of the non-null lagged readings, since outliers skew high."""
    sorted_values = sort_array(array_compact(array(*map(_lag_column, lags))))
    return get(sorted_values, floor((size(sorted_values) - 1) / 2).cast("int"))


def _solar_elevation_sine(lag_minutes: int) -> Column:
    """Return the sine of the solar elevation angle, or 0 at night."""
    declination = -0.409 * cos(math.tau * (dayofyear("timestamp_utc") + 10) / 365)
    days = (epoch_seconds("timestamp_utc") - 60 * lag_minutes) / SECONDS_PER_DAY
    hour_angle_term = (
        math.cos(_LATITUDE) * cos(declination) * cos(math.tau * (days - _SOLAR_NOON))
    )
    return greatest(math.sin(_LATITUDE) * sin(declination) + hour_angle_term, lit(0.0))
