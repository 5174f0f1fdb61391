"""Historical backfill pipeline, from fetched chunks to the hourly balance."""

from functools import partial

from pyspark.sql import DataFrame

from wattline.ingest.lake import Lake, ingest
from wattline.ingest.load import RawZone, load_years
from wattline.market import DATASETS, INGEST_PERIOD, Period
from wattline.plans.nightly import build_models
from wattline.session import run_concurrently
from wattline.sources.delivery import Delivery
from wattline.sources.layout import DEFAULT_GRAIN
from wattline.sources.schemas import SERIES_CATALOG
from wattline.warehouse.models import BALANCE, Warehouse


def backfill(
    delivery: Delivery,
    folder: str,
    period: Period = INGEST_PERIOD,
    grain: str = DEFAULT_GRAIN,
) -> DataFrame:
    """Populate ``lake``, ``raw`` and ``warehouse`` under ``folder`` and return the stored balance.

    The three datasets are ingested and loaded concurrently. Every step is idempotent, so an
    interrupted backfill can be rerun from the start.
    """
    spark = delivery.spark
    lake = Lake(spark, f"{folder}/lake")
    raw = RawZone(spark, f"{folder}/raw")

    def ingest_and_load(dataset: str) -> None:
        ingest(delivery, lake, dataset, period)
        load_years(lake.readings(dataset), delivery.read(SERIES_CATALOG), raw, dataset)

    run_concurrently(spark, [partial(ingest_and_load, dataset) for dataset in DATASETS])
    warehouse = Warehouse(spark, f"{folder}/warehouse", grain)
    return build_models(warehouse, raw.raw_tables(), [BALANCE])[BALANCE]
