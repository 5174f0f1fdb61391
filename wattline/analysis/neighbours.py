"""Price spreads between a region and its neighbouring bidding zones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from wattline.functions.calendar import month_start
from wattline.functions.clock import local_date
from wattline.market_files.frame import FRAME_KEY, HOME_ZONE
from wattline.market_files.lines import LINE_ORDER
from wattline.operators.latest import latest

# Prices are published in whole cents, so differences below this (EUR/MWh) are treated as zero.
PRICE_TOLERANCE = 0.005


def price_spreads(zone_prices_df: DataFrame, home_zone: str = HOME_ZONE) -> DataFrame:
    """Aggregate price spreads (home minus neighbour) per region, ``zone`` and local month.

    ``zone_prices_df`` holds cleaned price records. They are deduplicated to the latest download
    per zone and timestamp, even if its price is null. Equal prices indicate that the
    interconnector between two zones was not congested.
    """
    price = col("price_eur_mwh")
    home_price = col("home")
    spread = col("spread")
    is_home = col("zone") == home_zone
    key_cols = [*FRAME_KEY, "zone"]
    return (
        latest(
            zone_prices_df.select(*key_cols, *LINE_ORDER, price), key_cols, LINE_ORDER
        )
        .withColumn(
            "home", F.max(when(is_home, price)).over(Window.partitionBy(FRAME_KEY))
        )
        .withColumn("spread", home_price - price)
        .filter(~is_home & spread.isNotNull())
        .groupBy(
            "region_id",
            "zone",
            month_start(local_date("start_utc")).alias("month_start"),
        )
        .agg(
            count("*").alias("pairs"),
            count_if(F.abs(spread) < PRICE_TOLERANCE).alias("equal_intervals"),
            count_if(spread <= -PRICE_TOLERANCE).alias("home_cheaper_intervals"),
            count_if(spread >= PRICE_TOLERANCE).alias("home_dearer_intervals"),
            count_if((home_price < 0) & (price < 0)).alias("both_negative_intervals"),
            avg(spread).alias("mean_spread"),
            avg(F.abs(spread)).alias("mean_abs_spread"),
            F.max(F.abs(spread)).alias("max_abs_spread"),
        )
    )
