"""Streaming alerts for extreme prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from wattline.functions.clock import local_time
from wattline.market import EXTREME_HIGH_PRICE, EXTREME_NEGATIVE_PRICE
from wattline.operators.latest import anti_join
from wattline.sources.tables import Batch
from wattline.streaming.sink import Sink

ALERTS = "price_alerts"
ALERT_KEY = ["region_id", "timestamp_utc", "kind"]


def start_price_alerts(
    prices_df: DataFrame,
    sink: Sink,
    lower_threshold: float = EXTREME_NEGATIVE_PRICE,
    upper_threshold: float = EXTREME_HIGH_PRICE,
) -> StreamingQuery:
    """Append one alert per region, timestamp and ``kind`` when any raw price breaches a threshold.

    An alert records the most extreme price in the micro-batch that triggered it. Duplicates are
    dropped no matter how late they arrive, and price revisions never retract an alert.
    """
    alerts_table = sink.table(ALERTS, "timestamp_utc")
    price = col("price_eur_mwh")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if alerts_table.has_batch(batch):
            return
        extreme_price = when(col("kind") == "spike", F.max(price)).otherwise(
            F.min(price)
        )
        alerts_df = batch_df.groupBy(ALERT_KEY).agg(
            local_time("timestamp_utc").alias("berlin_time"),
            extreme_price.alias("price_eur_mwh"),
        )
        alerts_table.append(
            anti_join(alerts_df, alerts_table.located(alerts_df), ALERT_KEY), batch
        )

    kind = (
        when(price > upper_threshold, "spike")
        .otherwise("extreme_negative")
        .alias("kind")
    )
    extremes_df = prices_df.filter(
        (price > upper_threshold) | (price < lower_threshold)
    )
    return sink.start(
        ALERTS,
        extremes_df.select("region_id", "timestamp_utc", kind, price),
        process_batch,
    )
