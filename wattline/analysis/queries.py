"""Analysis queries that run against a delivery folder."""

from pyspark.sql import DataFrame, SparkSession

from wattline.analysis import (
    balance,
    demand,
    green,
    neighbours,
    prices,
    surplus,
    transition,
)
from wattline.market import PRICE
from wattline.market_files.cleaning import parse_typed_rows
from wattline.market_files.frame import get_latest_generation, get_latest_prices
from wattline.market_files.lines import MarketFiles
from wattline.market_files.queries import market_frame
from wattline.sources.delivery import Delivery
from wattline.sources.schemas import (
    POLICY_EVENTS,
    RAW_CONSUMPTION,
    RAW_GENERATION,
    RAW_PRICES,
)
from wattline.warehouse.staging import stage_consumption, stage_generation, stage_prices


def _read_staged_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_generation(Delivery(spark, data_dir).read(RAW_GENERATION))


def _read_staged_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_consumption(Delivery(spark, data_dir).read(RAW_CONSUMPTION))


def _read_staged_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_prices(Delivery(spark, data_dir).read(RAW_PRICES))


def share_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate price with the wind and solar share and with residual load, per region."""
    return surplus.share_price_correlation(market_frame(spark, data_dir))


def price_by_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price quartiles and negative-price rates with and without wind and solar surplus."""
    return surplus.price_by_surplus(market_frame(spark, data_dir))


def surplus_moment_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wind and solar surplus intervals by month and by hour, in UTC and local time."""
    return surplus.surplus_calendar(market_frame(spark, data_dir))


def record_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the generation mix and load for the day each region's wind and solar share peaked."""
    return surplus.record_day_profile(market_frame(spark, data_dir))


def daily_theoretical_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily generation in excess of load from the six main sources."""
    return surplus.theoretical_export(market_frame(spark, data_dir))


def share_price_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 8,000 quarter-hours for a scatter plot of share against price."""
    return surplus.share_price_sample(market_frame(spark, data_dir))


def green_sufficiency_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of intervals with negative residual load: overall, by year and by month."""
    return green.sufficiency_by_period(market_frame(spark, data_dir))


def green_day_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's ten greenest and ten least green days."""
    return green.rank_extreme_days(market_frame(spark, data_dir))


def green_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days with full, partial or no coverage by wind and solar."""
    return green.count_green_days(market_frame(spark, data_dir))


def negative_price_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative-price quarter-hours in the price files by year, month, hour and weekday."""
    files = MarketFiles.delivered(Delivery(spark, data_dir))
    return prices.negative_price_calendar(get_latest_prices(files))


def cheapest_dispatch_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's cheapest contiguous four-hour window for EV charging or flexible loads."""
    return prices.find_cheapest_windows(_read_staged_prices(spark, data_dir))


def negative_price_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive negative prices, with their duration and magnitude."""
    return prices.negative_price_episodes(_read_staged_prices(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles (tails, quartiles and median) per region and year."""
    return prices.yearly_quantiles(_read_staged_prices(spark, data_dir))


def price_volatility_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's price standard deviation and daily spreads to track volatility."""
    return prices.monthly_volatility(_read_staged_prices(spark, data_dir))


def neighbour_price_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly price spreads against each neighbouring zone and report which is cheaper."""
    files = MarketFiles.delivered(Delivery(spark, data_dir))
    return neighbours.price_spreads(parse_typed_rows(files, PRICE))


def nuclear_exit_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mix of six main sources in the months before and after the nuclear shutdown."""
    files = MarketFiles.delivered(Delivery(spark, data_dir))
    generation = get_latest_generation(files, transition.NUCLEAR_EXIT_SOURCES)
    return transition.compare_generation_mix(generation)


def policy_event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare generation and price by energy type in the month before and after policy events."""
    events = Delivery(spark, data_dir).read(POLICY_EVENTS)
    return transition.event_impact(
        events,
        _read_staged_generation(spark, data_dir),
        _read_staged_prices(spark, data_dir),
    )


def monthly_mix_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each energy type's monthly share, capture price and year-over-year share change."""
    return transition.monthly_mix(
        _read_staged_generation(spark, data_dir), _read_staged_prices(spark, data_dir)
    )


def region_renewable_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by yearly renewable share and compute growth since their first year."""
    return transition.renewable_benchmark(_read_staged_generation(spark, data_dir))


def coal_phaseout_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the monthly coal share with a linear trajectory to zero by the end of 2030."""
    return transition.coal_phase_out(_read_staged_generation(spark, data_dir))


def peak_output_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly peak sustained power and its growth by energy type, as a capacity proxy."""
    return transition.yearly_peaks(_read_staged_generation(spark, data_dir))


def residual_load_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly residual load (demand minus wind and solar) and its year-over-year change."""
    return demand.residual_load_trend(_read_staged_consumption(spark, data_dir))


def renewable_expansion_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate yearly coverage, surplus and backup needs with wind and solar scaled by up to 3x."""
    return demand.simulate_expansion(_read_staged_consumption(spark, data_dir))


def load_shape_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly load relative to the daily mean, per year, to track shifts in the peak."""
    return demand.hourly_load_profile(_read_staged_consumption(spark, data_dir))


def green_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous periods in which wind and solar covered demand, with their surplus energy."""
    return demand.green_spells(_read_staged_consumption(spark, data_dir))


def hourly_balance_energy_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the balance per actual hour by summing deduplicated load and generation."""
    return balance.hourly_energy_balance(
        _read_staged_generation(spark, data_dir),
        _read_staged_consumption(spark, data_dir),
    )


def generation_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings where an energy type's output fell by more than half from at least 100 MWh."""
    return balance.find_generation_drops(_read_staged_generation(spark, data_dir))
