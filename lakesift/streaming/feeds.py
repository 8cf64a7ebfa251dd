"""Tables that are updated incrementally from the typed feeds.

Amendments can arrive arbitrarily late, so there is no watermark and state is kept in persisted tables. Every
update is a maximum, a minimum or a set union, so batches are idempotent and can be applied in any order.
"""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakesift.concurrency import run_concurrently
from lakesift.feeds.weather import (
    HAS_READING_KEY,
    READING_KEY,
    VALID_RAIN,
    VALID_TEMPERATURE,
    with_reading_time,
)
from lakesift.feeds.weather_table import READING_MONTH
from lakesift.functions.sql import aliased_columns
from lakesift.functions.times import truncate_to_hour
from lakesift.operators.joins import filter_by_null_safe_join
from lakesift.operators.versions import (
    DELIVERY_ORDER,
    deduplicate_records,
    latest_per_key,
)
from lakesift.storage import locations
from lakesift.storage.journal import Journal
from lakesift.storage.versioned import DEFAULT_BUCKETS, VersionedTable, bucket_of
from lakesift.streaming.runner import TriggerConfig, start

_VERSION_KEY = ["tamainid", "record_id"]
_HOUR_KEY = ["town_id", "hour_start"]
# On-time versions of a reading are deduplicated to one row, while each late record keeps its own row.
_RECORD_KEY = [*READING_KEY, "late_id"]


class CrashReportStream:
    """Maintains ``reports``: the latest version of each crash report, its ``versions`` and ``first_received_at``."""

    def __init__(
        self, spark: SparkSession, location: str, buckets: int = DEFAULT_BUCKETS
    ):
        self._location = locations.qualify_location(spark, location)
        self.reports = VersionedTable(
            spark,
            locations.join_path(self._location, "reports"),
            "bucket",
            ["tamainid"],
        )
        self.set_aside = locations.join_path(self._location, "set_aside")
        self._seen = VersionedTable(
            spark,
            locations.join_path(self._location, "seen_records"),
            "bucket",
            _VERSION_KEY,
        )
        self._journal = Journal(spark, locations.join_path(self._location, "journal"))
        self._bucket = bucket_of("tamainid", buckets)

    def follow(
        self, feed_df: DataFrame, trigger: TriggerConfig = TriggerConfig()
    ) -> StreamingQuery:
        return start(feed_df, self._location, self.upsert, trigger)

    def upsert(self, batch_df: DataFrame, batch_name: str) -> None:
        """Upsert one batch of feed rows. Rows without a ``tamainid`` are quarantined in ``set_aside``."""
        missing_id_df = batch_df.where("tamainid IS NULL")
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._merge(
                batch_df.where("tamainid IS NOT NULL").selectExpr("*", self._bucket)
            ),
            lambda: self._journal.publish(
                batch_name, {self.set_aside: missing_id_df.write.parquet}
            ),
        )

    def _merge(self, updates_df: DataFrame) -> None:
        """Merge rows into ``reports``. Record ids are kept in a separate table, so versions per report are unbounded."""
        affected_partitions = self.reports.partitions_of(updates_df)
        self._seen.merge(
            updates_df.select(*_VERSION_KEY, "bucket"),
            DataFrame.distinct,
            affected_partitions,
        )
        seen_df = filter_by_null_safe_join(
            self._seen.read(affected_partitions), updates_df, ["tamainid"]
        )
        version_counts_df = seen_df.groupBy("tamainid").agg(
            *aliased_columns(versions="count(*)")
        )

        def get_latest_reports(candidates_df: DataFrame) -> DataFrame:
            latest_df = latest_per_key(
                candidates_df, ["tamainid"], first_received_at="min(first_received_at)"
            )
            return latest_df.drop("versions").join(version_counts_df, "tamainid")

        self.reports.merge(
            updates_df.selectExpr("*", "received_at AS first_received_at"),
            get_latest_reports,
            affected_partitions,
        )


class HourlyWeatherStream:
    """Maintains ``hours``: the weather feed aggregated by town and hour.

    A record received more than ``late_after_hours`` after its reading contributes only to the late count, and is
    copied once to the ``late_records`` folder.
    """

    def __init__(self, spark: SparkSession, location: str, late_after_hours: int = 48):
        self._location = locations.qualify_location(spark, location)
        self.hours = VersionedTable(
            spark,
            locations.join_path(self._location, "hours"),
            "reading_month",
            _HOUR_KEY,
        )
        self.late_records = locations.join_path(self._location, "late_records")
        self._readings = VersionedTable(
            spark, f"{self._location}/readings", "reading_month", _RECORD_KEY
        )
        self._journal = Journal(spark, locations.join_path(self._location, "journal"))
        self._is_late = f"received_at > reading_at + INTERVAL {late_after_hours} HOURS"

    def follow(
        self, feed_df: DataFrame, trigger: TriggerConfig = TriggerConfig()
    ) -> StreamingQuery:
        return start(feed_df, self._location, self.update, trigger)

    def update(self, batch_df: DataFrame, batch_name: str) -> None:
        """Merge one batch of feed rows and recompute the aggregates for the affected hours."""
        readings_df = with_reading_time(batch_df).where(HAS_READING_KEY)
        readings_df = readings_df.selectExpr(
            "*", READING_MONTH, f"IF({self._is_late}, record_id, NULL) AS late_id"
        )
        readings_df = readings_df.selectExpr(
            "*", f"{truncate_to_hour('reading_at')} AS hour_start"
        )
        affected_partitions = self._readings.partitions_of(readings_df)
        late_df = deduplicate_records(readings_df.where("late_id IS NOT NULL"))
        if self._readings.exists():
            late_df = late_df.join(
                self._readings.read(affected_partitions).where("late_id IS NOT NULL"),
                "late_id",
                "left_anti",
            )
        self._journal.publish(
            batch_name,
            {self.late_records: late_df.select(*batch_df.columns).write.parquet},
        )

        self._readings.merge(
            readings_df.select(
                *_RECORD_KEY,
                *DELIVERY_ORDER,
                "tempout",
                "rain",
                "hispeed",
                "hour_start",
                "reading_month",
            ),
            functools.partial(latest_per_key, key=_RECORD_KEY),
            affected_partitions,
        )
        on_time_filter = "FILTER (WHERE late_id IS NULL)"
        self.hours.upsert(
            filter_by_null_safe_join(
                self._readings.read(affected_partitions), readings_df, _HOUR_KEY
            )
            .groupBy("reading_month", *_HOUR_KEY)
            .agg(
                *aliased_columns(
                    readings=f"count(*) {on_time_filter}",
                    late_records="count(late_id)",
                    mean_temp=f"avg({VALID_TEMPERATURE}) {on_time_filter}",
                    total_rain=f"sum({VALID_RAIN}) {on_time_filter}",
                    max_gust=f"max(hispeed) {on_time_filter}",
                )
            )
        )
