"""Tests for forecast accuracy on held-out data and for look-ahead leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.build import at, consumption, make_df, price, quarter_hour_range
from tests.compare import assert_same_rows, run_duckdb_sql
from wattline.forecasting.green import forecast_green_hours
from wattline.forecasting.load import forecast_load
from wattline.forecasting.price import forecast_price
from wattline.forecasting.queries import (
    green_hour_forecast,
    load_forecast,
    price_forecast,
    price_residual_robust_fit,
    wind_solar_forecast,
)
from wattline.forecasting.wind_solar import forecast_wind_and_solar
from wattline.functions.clock import instant
from wattline.registry import get_plain_sql
from wattline.sources.delivery import Delivery
from wattline.sources.schemas import RAW_CONSUMPTION, RAW_GENERATION, RAW_PRICES
from wattline.warehouse.staging import stage_generation

KEY = ["region_id", "hour_utc"]
HELD_OUT_EXAMPLES_SQL = """
    WITH hours AS (
        SELECT region_id, date_trunc('hour', timestamp_utc) AS hour_utc, avg({measure}) AS value
        FROM {table} WHERE {measure} IS NOT NULL GROUP BY ALL
    )
    SELECT region_id, hour_utc, {columns}
    FROM hours
    JOIN (SELECT region_id, hour_utc + INTERVAL {lag} HOUR AS hour_utc, value AS earlier FROM hours)
        USING (region_id, hour_utc)
    WHERE hour_utc >= '2025-01-01'
"""


@pytest.fixture(scope="module")
def sample(spark, data_root) -> Delivery:
    return Delivery(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def prices(sample):
    return price_forecast(sample.spark, sample.folder).toArrow()


@pytest.fixture(scope="module")
def loads(sample):
    return load_forecast(sample.spark, sample.folder).toArrow()


@pytest.fixture(scope="module")
def greens(sample):
    return green_hour_forecast(sample.spark, sample.folder).toArrow()


def relative_mae(forecast, target: str) -> float:
    actual, baseline, predicted = (
        forecast[f"{prefix}_{target}"].to_numpy()
        for prefix in ("actual", "baseline", "predicted")
    )
    return np.abs(actual - predicted).mean() / np.abs(actual - baseline).mean()


def green_hour_auc(forecast) -> float:
    scores = forecast["green_probability"].to_numpy()
    is_green = forecast["is_green"].to_numpy()
    assert ((scores >= 0) & (scores <= 1)).all()
    return (scores[is_green, None] > scores[~is_green]).mean()


def assert_examples_match(
    forecast, sample: Delivery, table: str, measure: str, lag: int, columns: str
):
    sql = HELD_OUT_EXAMPLES_SQL.format(
        table=table, measure=measure, lag=lag, columns=columns
    )
    expected = run_duckdb_sql(sample.folder, sql)
    assert_same_rows(forecast.select(expected.column_names), expected)


def test_price_forecast_beats_previous_day_baseline(prices, sample):
    columns = "value AS actual_price, earlier AS baseline_price"
    assert_examples_match(prices, sample, RAW_PRICES, "price_eur_mwh", 24, columns)
    assert relative_mae(prices, "price") < 0.7


def test_load_forecast_beats_previous_day_baseline(loads, sample):
    columns = "value AS actual_load, earlier AS baseline_load"
    assert_examples_match(loads, sample, RAW_CONSUMPTION, "grid_load", 24, columns)
    assert relative_mae(loads, "load") < 0.5


def test_green_hour_forecast_exceeds_auc_threshold(greens, sample):
    assert_examples_match(
        greens, sample, RAW_CONSUMPTION, "residual_load", 12, "value < 0 AS is_green"
    )
    assert green_hour_auc(greens) > 0.85


@pytest.fixture(scope="module")
def toy_market(spark):
    """Generate raw prices and consumption with weekly and solar cycles, wind drift and bad rows.

    The second region is a hundred times larger and only appears after the train/test split.
    """
    rng = np.random.default_rng(6)
    price_rows = []
    consumption_rows = []
    for region, scale, start in ((1, 100, "2024-11-10"), (2, 10_000, "2025-01-01")):
        wind = 0.0
        for hour in pd.date_range(start, "2025-01-25", freq="h").to_pydatetime():
            wind = 0.98 * wind + rng.normal(0, 0.06)
            residual_share = (
                0.5 - wind - 0.8 * max(0, np.cos((hour.hour - 11) * np.pi / 12))
            )
            is_weekend = (hour + pd.Timedelta(hours=1)).weekday() >= 5
            load = scale * (0.75 if is_weekend else 1) * rng.normal(1, 0.01)
            spot_price = (
                20
                + 100 * residual_share
                + rng.normal(0, 4)
                + 900 * (rng.random() < 0.005)
            )
            load_values, price_values = [load] * 3, [spot_price]
            if rng.random() < 0.05:
                load_values, price_values = [
                    *load_values,
                    rng.choice([None, 0.0, -load]),
                ], [spot_price, spot_price, None]
            if rng.random() > 0.02:
                consumption_rows += [
                    consumption(hour, value, load * residual_share, region)
                    for value in load_values
                ]
                price_rows += [price(hour, value, region) for value in price_values]
    return make_df(spark, RAW_PRICES, price_rows), make_df(
        spark, RAW_CONSUMPTION, consumption_rows
    )


def test_models_generalize_to_unseen_region(toy_market):
    prices_df, consumption_df = toy_market
    price_preds, load_preds, green_preds = (
        forecast_df.where(col("region_id") == 2).toArrow()
        for forecast_df in (
            forecast_price(prices_df, consumption_df),
            forecast_load(consumption_df),
            forecast_green_hours(consumption_df),
        )
    )
    assert relative_mae(price_preds, "price") < 0.7
    assert relative_mae(load_preds, "load") < 0.5
    assert green_hour_auc(green_preds) > 0.85


def assert_no_leakage(
    horizon_hours: int, original_forecast, column: str, rerun
) -> None:
    """Assert that perturbing inputs from a cutoff onward only affects predictions past the horizon."""
    before = original_forecast.to_pandas().set_index(KEY)[column].sort_index()
    timestamps = before.index.get_level_values("hour_utc")
    cutoff = timestamps.sort_values()[len(timestamps) // 2].to_pydatetime()

    def perturb(df, input_col):
        is_perturbed = col("timestamp_utc") >= instant(cutoff)
        perturbed_col = when(is_perturbed, F.abs(input_col) * 3 + 7).otherwise(
            col(input_col)
        )
        return df.withColumn(input_col, perturbed_col).repartition(3)

    after = rerun(perturb).toPandas().set_index(KEY)[column].sort_index()
    before_horizon = timestamps < cutoff + pd.Timedelta(hours=horizon_hours)
    assert before[before_horizon].tolist() == after[before_horizon].tolist()
    assert before[~before_horizon].tolist() != after[~before_horizon].tolist()


def test_price_forecast_has_no_price_leakage_within_24_hours(prices, sample):
    def rerun(perturb):
        perturbed_df = perturb(sample.read(RAW_PRICES), "price_eur_mwh")
        return forecast_price(perturbed_df, sample.read(RAW_CONSUMPTION))

    assert_no_leakage(24, prices, "predicted_price", rerun)


def test_load_forecast_has_no_leakage_within_24_hours(loads, sample):
    def rerun(perturb):
        return forecast_load(perturb(sample.read(RAW_CONSUMPTION), "grid_load"))

    assert_no_leakage(24, loads, "predicted_load", rerun)


def test_green_hour_forecast_has_no_leakage_within_12_hours(greens, sample):
    def rerun(perturb):
        perturbed_df = perturb(sample.read(RAW_CONSUMPTION), "residual_load")
        return forecast_green_hours(perturb(perturbed_df, "grid_load"))

    assert_no_leakage(12, greens, "green_probability", rerun)


@pytest.mark.parametrize(
    "start", ["2025-03-01", "2024-12-30 23:00"], ids=["none", "one"]
)
def test_forecasts_are_finite_with_little_or_no_training_data(spark, start):
    hours = quarter_hour_range(start, 400)[::4]
    load_values = [0.0, 5.0, -3.0, None, 8.0]
    demand = [
        consumption(t, load_values[n % 5], load_values[n % 3])
        for n, t in enumerate(hours)
    ]
    demand = make_df(spark, RAW_CONSUMPTION, demand)
    prices_df = make_df(
        spark, RAW_PRICES, [price(t, float(n), region=9) for n, t in enumerate(hours)]
    )
    price_preds = forecast_price(prices_df, demand).toPandas()
    load_preds = forecast_load(demand).toPandas()
    green_preds = forecast_green_hours(demand).toPandas()
    for values in (
        price_preds.predicted_price,
        load_preds.predicted_load,
        green_preds.green_probability,
    ):
        assert len(values) > 0
        assert np.isfinite(values).all()
    if at(start).year == 2025:
        assert price_preds.predicted_price.equals(price_preds.baseline_price)
        assert load_preds.predicted_load.equals(load_preds.baseline_load)


def test_robust_price_fit_matches_irls_reference(sample):
    fits = (
        price_residual_robust_fit(sample.spark, sample.folder)
        .toPandas()
        .set_index("region_id")
    )
    measures = ["avg_residual_load_mwh", "avg_price_eur_mwh"]
    balance = run_duckdb_sql(sample.folder, get_plain_sql("fct_energy_balance"))
    hourly_pdf = balance.to_pandas().dropna(subset=measures)

    def huber_loss(errors):
        return np.where(
            abs(errors) <= 20, errors**2 / 2, 20 * (abs(errors) - 10)
        ).mean()

    assert set(fits.index) == set(hourly_pdf.region_id)
    for region, points in hourly_pdf.groupby("region_id"):
        (x, y), fit, weights = points[measures].to_numpy().T, fits.loc[region], None
        for _ in range(200):
            errors = y - np.polyval(np.polyfit(x, y, 1, w=weights), x)
            weights = np.sqrt(20 / np.maximum(abs(errors), 20))
        assert fit.hours == len(points)
        assert fit.mean_loss == pytest.approx(
            huber_loss(y - fit.intercept - fit.slope * x)
        )
        assert fit.mean_loss <= huber_loss(errors) * 1.001


@pytest.fixture(scope="module")
def winds(sample):
    return wind_solar_forecast(sample.spark, sample.folder).toArrow()


def test_wind_and_solar_forecast_beats_previous_hour_baseline(winds, sample):
    examples_sql = """
        WITH kept AS (
            SELECT DISTINCT ON (region_id, energy_type, timestamp_utc) * FROM electricity_generation
            WHERE energy_type IN ('wind_onshore', 'wind_offshore', 'photovoltaics')
                AND value_mwh IS NOT NULL
            ORDER BY loaded_at DESC, value_mwh DESC
        )
        SELECT region_id, energy_type, later.timestamp_utc, later.value_mwh AS actual_mwh,
            earlier.value_mwh AS baseline_mwh
        FROM kept AS later JOIN kept AS earlier USING (region_id, energy_type)
        WHERE later.timestamp_utc = earlier.timestamp_utc + INTERVAL 1 HOUR
            AND later.timestamp_utc >= '2025-01-01'
    """
    assert_same_rows(
        winds.drop_columns("predicted_mwh"), run_duckdb_sql(sample.folder, examples_sql)
    )
    assert relative_mae(winds, "mwh") <= 0.75


def test_wind_and_solar_forecast_has_no_leakage_within_one_hour(winds, sample):
    key_columns = ["timestamp_utc", "region_id", "energy_type"]
    before = winds.to_pandas().set_index(key_columns)["predicted_mwh"].sort_index()
    timestamps = before.index.get_level_values("timestamp_utc")
    cutoff = timestamps[len(timestamps) // 2].to_pydatetime()
    offset = when(col("timestamp_utc") >= instant(cutoff), 50).otherwise(0)
    perturbed_df = sample.read(RAW_GENERATION).withColumn(
        "value_mwh", col("value_mwh") + offset
    )
    after = (
        forecast_wind_and_solar(stage_generation(perturbed_df.repartition(3)))
        .toArrow()
        .to_pandas()
    )
    is_changed = before != after.set_index(key_columns)["predicted_mwh"].sort_index()
    assert timestamps[is_changed].min() >= cutoff + pd.Timedelta(hours=1)


def test_untrained_wind_and_solar_forecast_falls_back_to_baseline(sample):
    forecast_df = wind_solar_forecast(
        sample.spark, sample.folder, split=at("2000-01-01")
    )
    assert forecast_df.where(
        ~col("predicted_mwh").eqNullSafe(col("baseline_mwh"))
    ).isEmpty()
