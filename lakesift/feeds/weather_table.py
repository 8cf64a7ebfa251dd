"""Persistent table of current weather readings, partitioned by month."""

import functools

from pyspark.sql import DataFrame, SparkSession

from lakesift.concurrency import run_concurrently
from lakesift.feeds.weather import HAS_READING_KEY, READING_KEY, with_reading_time
from lakesift.operators.versions import latest_per_key
from lakesift.storage import locations
from lakesift.storage.journal import Journal
from lakesift.storage.versioned import VersionedTable

READING_MONTH = "left(rowid, 7) AS reading_month"


class WeatherTable:
    """One row per town and timestamp. Batch loads are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, location: str):
        location = locations.qualify_location(spark, location)
        self.readings = VersionedTable(
            spark,
            locations.join_path(location, "readings"),
            "reading_month",
            READING_KEY,
        )
        self.quarantine = locations.join_path(location, "quarantine")
        self._journal = Journal(spark, locations.join_path(location, "journal"))

    def load(self, batch: DataFrame, batch_name: str) -> None:
        """Merge feed rows into their monthly partitions. Rows without a town or a valid timestamp are quarantined.

        ``batch_name`` prevents a rerun from writing the same rows to the quarantine twice.
        """
        timestamped = with_reading_time(batch)
        readings = timestamped.where(HAS_READING_KEY).selectExpr(
            "*", READING_MONTH, "received_at AS first_received_at"
        )
        rejected_records = timestamped.where(f"NOT ({HAS_READING_KEY})").select(
            *batch.columns
        )
        keep_latest = functools.partial(
            latest_per_key, key=READING_KEY, first_received_at="min(first_received_at)"
        )
        run_concurrently(
            batch.sparkSession,
            lambda: self.readings.merge(readings, keep_latest),
            lambda: self._journal.publish(
                batch_name, {self.quarantine: rejected_records.write.parquet}
            ),
        )
