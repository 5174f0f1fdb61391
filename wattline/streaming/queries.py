"""Query entry points that run the streaming jobs on a delivery folder.

Each query streams the available files into a new run folder under the shared folder, waits
until they have all been processed, and returns the output table.
"""

from pyspark.sql import DataFrame, SparkSession

from wattline.session import new_run_folder
from wattline.sources.delivery import Delivery
from wattline.sources.tables import Table
from wattline.streaming.alerts import ALERTS
from wattline.streaming.hourly import HOURLY_TOTALS, compute_hourly_metrics
from wattline.streaming.jobs import start_stream
from wattline.streaming.readings import READINGS
from wattline.warehouse.marts import MIX_COLUMNS
from wattline.warehouse.models import MIX


def _run_stream_and_read(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    run_folder = new_run_folder(spark)
    start_stream(table_name, Delivery(spark, data_dir), run_folder).awaitTermination()
    return Table(spark, f"{run_folder}/{table_name}").read()


def stream_chunk_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all chunk responses, including revisions, and return the latest readings."""
    return _run_stream_and_read(spark, data_dir, READINGS)


def stream_energy_mix_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all generation rows and return the energy mix mart."""
    return _run_stream_and_read(spark, data_dir, MIX).select(*MIX_COLUMNS)


def stream_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three raw tables and return hourly generation, load and price metrics."""
    return compute_hourly_metrics(_run_stream_and_read(spark, data_dir, HOURLY_TOTALS))


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all prices and return the alerts for price spikes and extreme negative prices."""
    return _run_stream_and_read(spark, data_dir, ALERTS)
