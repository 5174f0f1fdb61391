"""Query entry points that train and apply the models on a delivery directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattline.forecasting.green import forecast_green_hours
from wattline.forecasting.history import DEFAULT_SPLIT
from wattline.forecasting.load import forecast_load
from wattline.forecasting.price import forecast_price, fit_price_response
from wattline.forecasting.wind_solar import forecast_wind_and_solar
from wattline.sources.delivery import Delivery
from wattline.sources.schemas import RAW_CONSUMPTION, RAW_GENERATION, RAW_PRICES
from wattline.warehouse.models import BALANCE, compute_model
from wattline.warehouse.staging import stage_generation


def price_residual_robust_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of price on residual load per region, robust to price spikes."""
    return fit_price_response(
        compute_model(BALANCE, Delivery(spark, data_dir).raw_tables())
    )


def price_forecast(
    spark: SparkSession, data_dir: str, split: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Forecast hourly prices a day ahead from ``split`` onward, training on earlier hours."""
    delivery = Delivery(spark, data_dir)
    return forecast_price(
        delivery.read(RAW_PRICES), delivery.read(RAW_CONSUMPTION), split
    )


def load_forecast(
    spark: SparkSession, data_dir: str, split: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Forecast hourly load a day ahead from ``split`` onward, training on earlier hours."""
    return forecast_load(Delivery(spark, data_dir).read(RAW_CONSUMPTION), split)


def green_hour_forecast(
    spark: SparkSession, data_dir: str, split: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Forecast the probability that wind and solar cover the load, 12 hours ahead.

    Predictions are hourly, from ``split`` onward.
    """
    return forecast_green_hours(Delivery(spark, data_dir).read(RAW_CONSUMPTION), split)


def wind_solar_forecast(
    spark: SparkSession, data_dir: str, split: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Forecast wind and solar generation an hour ahead from ``split`` onward."""
    generation = stage_generation(Delivery(spark, data_dir).read(RAW_GENERATION))
    return forecast_wind_and_solar(generation, split)
