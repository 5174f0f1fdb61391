"""Deduplicate overlapping downloads by region and quarter-hour, and merge the market datasets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, struct, try_divide, when

from wattline.functions.columns import holds
from wattline.functions.numeric import row_sum
from wattline.market import CONSUMPTION, DATASETS, GENERATION, PRICE, WIND_AND_SOLAR
from wattline.market_files.lines import LINE_ORDER, MarketFiles
from wattline.operators.latest import latest

FRAME_KEY = ["region_id", "start_utc"]
# The column of a price file that holds the region's own price.
HOME_ZONE = "home_zone"
MAIN_SOURCES = (*WIND_AND_SOLAR, "lignite", "hard_coal", "fossil_gas")

_LOADS = ("grid_load", "residual_load")


def _file_has_column(value_cols: Sequence[str], name: str) -> Column:
    return get("positions", value_cols.index(name)).isNotNull()


def _get_latest_lines(lines_df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    df = lines_df.select(*FRAME_KEY, *LINE_ORDER, *value_cols)
    return latest(df, FRAME_KEY, LINE_ORDER).drop(*LINE_ORDER)


def get_latest_generation(files: MarketFiles, energy_types: Sequence[str]) -> DataFrame:
    """Return the latest generation row per region and timestamp, even if its values are null."""
    return _get_latest_lines(files.with_values(energy_types, GENERATION), energy_types)


def get_latest_prices(files: MarketFiles, zone: str = HOME_ZONE) -> DataFrame:
    """Return the latest ``price_eur_mwh`` per region and timestamp from files with ``zone``."""
    lines_df = files.with_values([zone], PRICE).filter(_file_has_column([zone], zone))
    return _get_latest_lines(lines_df, ["start_local", zone]).withColumnRenamed(
        zone, "price_eur_mwh"
    )


def market_frame(files: MarketFiles, zone: str = HOME_ZONE) -> DataFrame:
    """Merge generation, load and price for each region and timestamp with generation and load rows.

    ``re_share`` is wind and solar as a fraction of load, and ``residual_error`` is the published
    residual load minus the computed one. A single pass over the lines and one shuffle both
    select each dataset's latest download and align the three datasets.
    """
    value_cols = (*MAIN_SOURCES, *_LOADS, zone)
    dataset = col("dataset")

    def get_latest_line(condition: Column, columns: Sequence[str]) -> Column:
        return F.max(when(condition, struct(*LINE_ORDER, *columns)))

    merged_df = (
        files.with_values(value_cols, *DATASETS)
        .groupBy(FRAME_KEY)
        .agg(
            get_latest_line(dataset == GENERATION, MAIN_SOURCES).alias(GENERATION),
            get_latest_line(dataset == CONSUMPTION, _LOADS).alias(CONSUMPTION),
            get_latest_line(
                (dataset == PRICE) & _file_has_column(value_cols, zone), [zone]
            ).alias(PRICE),
        )
        .filter(col(GENERATION).isNotNull() & col(CONSUMPTION).isNotNull())
        .select(
            *FRAME_KEY,
            *(f"{GENERATION}.{name}" for name in MAIN_SOURCES),
            *(f"{CONSUMPTION}.{name}" for name in _LOADS),
            col(f"{PRICE}.{zone}").alias("price_eur_mwh"),
        )
    )
    wind_and_solar = row_sum(*WIND_AND_SOLAR)
    load = col("grid_load")
    share = try_divide(wind_and_solar, load)
    return merged_df.withColumns(
        {
            "computed_residual_load": load - wind_and_solar,
            "residual_error": col("residual_load") - (load - wind_and_solar),
            "re_share": share,
            "is_surplus": holds(share > 1),
        }
    )
