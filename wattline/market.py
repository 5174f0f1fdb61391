"""Market constants shared by all jobs: time settings, series names and date ranges."""

from dataclasses import dataclass
from datetime import date, timedelta

MARKET_ZONE = "Europe/Berlin"
# The local hour that occurs twice when daylight saving time (DST) ends.
REPEATED_HOUR = 2

STEP = timedelta(minutes=15)
STEP_MINUTES = 15
STEP_SECONDS = 900
STEPS_PER_HOUR = 4
HOURS_PER_DAY = 24

GENERATION = "generation"
CONSUMPTION = "consumption"
PRICE = "price"
DATASETS = (GENERATION, CONSUMPTION, PRICE)

# The published generation series, in the column order of wide tables.
ENERGY_TYPES = (
    "biomass",
    "hydropower",
    "wind_offshore",
    "wind_onshore",
    "photovoltaics",
    "other_renewable",
    "nuclear",
    "lignite",
    "hard_coal",
    "fossil_gas",
    "hydro_pumped_storage",
    "other_conventional",
)
WIND_AND_SOLAR = ("wind_onshore", "wind_offshore", "photovoltaics")
CATEGORIES = ("renewable", "nuclear", "fossil", "other")

# The published consumption series and the price series.
CONSUMPTION_SERIES = ("grid_load", "residual_load", "pumped_storage_consumption")
PRICE_SERIES = "day_ahead"

# Extreme price thresholds for reports and alerts, in EUR/MWh.
EXTREME_NEGATIVE_PRICE = -100.0
EXTREME_HIGH_PRICE = 300.0


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"period ends ({self.end}) before it starts ({self.start})"
            )


# The local dates that the dashboards cover.
STUDY_PERIOD = Period(date(2019, 1, 1), date(2025, 12, 31))
# The default ingestion range, from midnight UTC to midnight UTC.
INGEST_PERIOD = Period(date(2019, 1, 1), date(2026, 1, 1))
