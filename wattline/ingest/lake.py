"""The data lake of readings, partitioned by dataset, series and UTC year, and its ingest job."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattline.functions.clock import date_to_epoch_millis
from wattline.ingest.chunks import READING_KEY, get_latest_readings, later_fetches
from wattline.ingest.fetches import Fetches
from wattline.market import INGEST_PERIOD, Period
from wattline.session import run_concurrently
from wattline.sources.delivery import Delivery
from wattline.sources.layout import Layout
from wattline.sources.tables import Table

log = logging.getLogger(__name__)

_LAYOUT = Layout(
    levels={"type": "series_name", "year": "year(reading_utc)"},
    cluster_by=["region_id", "reading_utc"],
    file_by=["month(reading_utc)"],
)


@dataclass(frozen=True)
class Lake:
    """One table of readings per dataset, and the report of each dataset's last ingest."""

    spark: SparkSession
    folder: str

    def table(self, dataset: str) -> Table:
        """Return the dataset's readings table, partitioned as ``type=<series>/year=<year>``."""
        return Table(self.spark, f"{self.folder}/{dataset}", _LAYOUT)

    def problems(self, dataset: str) -> Table:
        """Return the table of chunks and series skipped by the dataset's last ingest."""
        return Table(self.spark, f"{self.folder}/problems/{dataset}")

    def readings(self, *datasets: str, year: int | None = None) -> DataFrame:
        """Read the datasets in the loader's input schema, pruning partitions to ``year`` if set."""
        partition_filter = None if year is None else col("year") == year
        df = reduce(
            DataFrame.unionByName,
            (self.table(d).read(partition_filter) for d in datasets),
        )
        written_at = col("fetched_at").alias("written_at")
        return df.select(
            "region_id", "series_name", written_at, "reading_utc", "reading"
        )


def ingest(
    delivery: Delivery, lake: Lake, dataset: str, period: Period = INGEST_PERIOD
) -> dict[str, int]:
    """Upsert a dataset's readings for ``period`` into the lake.

    Both period bounds (midnight UTC) are inclusive. Readings retain their fetch time and the
    latest fetch takes precedence, so runs are idempotent and may overlap or occur in any order.
    Skipped chunks and series are written to ``lake.problems(dataset)``, logged, and returned as
    counts by reason.
    """
    fetches = Fetches(delivery, dataset, period)
    start_ms = date_to_epoch_millis(period.start)
    end_ms = date_to_epoch_millis(period.end)

    def upsert_readings() -> None:
        items = fetches.items().filter(col("epoch_ms").between(start_ms, end_ms))
        lake.table(dataset).upsert(
            get_latest_readings(items), READING_KEY, later_fetches
        )

    def report_problems() -> dict[str, int]:
        problems = lake.problems(dataset).replace(fetches.problems())
        return dict(problems.groupBy("reason").count().collect())

    _, skipped = run_concurrently(delivery.spark, [upsert_readings, report_problems])
    if skipped:
        log.warning(
            "%s ingest skipped %s; see %s",
            dataset,
            skipped,
            lake.problems(dataset).path,
        )
    return skipped
