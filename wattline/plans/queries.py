"""End-to-end pipelines exposed as queries on a delivery folder.

If ``output_dir`` is not set, they write to a new run folder under the shared folder.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.market import INGEST_PERIOD, Period
from wattline.plans.backfill import backfill
from wattline.plans.daily import append_fetched
from wattline.session import new_run_folder
from wattline.sources.delivery import Delivery, snapshot_as_of
from wattline.warehouse.models import BALANCE, STAGED_TABLES, Warehouse
from wattline.warehouse.queries import PREVIOUS_RUN


def backfill_chunks_to_balance(
    spark: SparkSession,
    data_dir: str,
    period: Period = INGEST_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the hourly balance from fetched chunks only, via the lake, raw and staging layers."""
    return backfill(
        Delivery(spark, data_dir), output_dir or new_run_folder(spark), period
    )


def daily_append_to_raw(
    spark: SparkSession,
    data_dir: str,
    period: Period = INGEST_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Append fetched readings missing from the raw tables and return a daily summary."""
    return append_fetched(
        Delivery(spark, data_dir), output_dir or new_run_folder(spark), period
    )
