"""Persistent table of current crash reports, updated by merging delivered files."""

from pyspark.sql import DataFrame, SparkSession

from lakesift.concurrency import run_concurrently
from lakesift.datasets import REPORT_FIELDS, build_schema
from lakesift.functions.sql import identifier
from lakesift.operators.versions import latest_per_key
from lakesift.sources.fileset import FileSet
from lakesift.sources.records import parse_typed_records
from lakesift.storage import locations
from lakesift.storage.journal import Journal
from lakesift.storage.versioned import DEFAULT_BUCKETS, VersionedTable, bucket_of
from lakesift.storage.workspace import materialize

_SCHEMA = build_schema(REPORT_FIELDS | {"tamainid": "long"})
_FIELDS = [identifier(name) for name in _SCHEMA.names]
# Feed rows have a null source file and nulls sort first, so delivered rows win timestamp ties.
_VERSION_ORDER = ("version_at", "source_file", "source_position")


class ReportTable:
    """One row per ``tamainid`` with all report fields, plus the source and timestamp of its version.

    ``action`` records how the row was written: ``kept`` from the feed, ``inserted`` or ``updated`` by a delivery.
    ``buckets`` must stay the same for the life of the table; a merge scans only the affected buckets.
    """

    def __init__(
        self, spark: SparkSession, location: str, buckets: int = DEFAULT_BUCKETS
    ):
        location = locations.qualify_location(spark, location)
        self.reports = VersionedTable(
            spark, locations.join_path(location, "reports"), "bucket", ["tamainid"]
        )
        self.set_aside = locations.join_path(location, "set_aside")
        self._journal = Journal(spark, locations.join_path(location, "journal"))
        self._bucket = bucket_of("tamainid", buckets)

    def start_from(self, feed: DataFrame) -> None:
        """Initialize a new table with the latest version of each report in the typed feed."""
        if self.reports.exists():
            raise FileExistsError("the report table has already been started")
        self.reports.upsert(
            latest_per_key(feed.where("tamainid IS NOT NULL"), ["tamainid"]).selectExpr(
                *_FIELDS,
                "received_at AS version_at",
                "string(NULL) AS source_file",
                "bigint(NULL) AS source_position",
                "'kept' AS action",
                self._bucket,
            )
        )

    def merge(self, files: FileSet, arrival_column: str, batch_name: str) -> None:
        """Upsert new and amended reports, ignoring stale versions. The merge is idempotent.

        ``arrival_column`` is the column of ``files`` used as the version timestamp. Malformed records and those
        without an ID are quarantined in ``set_aside``, once per ``batch_name``.
        """
        parsed, columns = parse_typed_records(
            files.of_format("json").records("key", arrival_column), "", _SCHEMA
        )
        lineage_columns = [
            f"{arrival_column} AS version_at",
            "key AS source_file",
            "position AS source_position",
        ]
        records = materialize(
            parsed.selectExpr(*columns, *lineage_columns, "defect", "line").selectExpr(
                "* EXCEPT (defect, line)",
                "IF(tamainid IS NULL, coalesce(defect, 'no_id'), NULL) AS reason",
                "IF(tamainid IS NULL, line, NULL) AS line",
            )
        )
        valid_records = records.where("reason IS NULL").selectExpr(
            "* EXCEPT (reason, line)", self._bucket
        )
        rejected_records = records.where("reason IS NOT NULL").select(
            "source_file", "source_position", "reason", "line"
        )
        run_concurrently(
            records.sparkSession,
            lambda: self.reports.merge(
                valid_records.selectExpr("*", "string(NULL) AS action"),
                _get_latest_versions,
            ),
            lambda: self._journal.publish(
                batch_name, {self.set_aside: rejected_records.write.parquet}
            ),
        )


def _get_latest_versions(rows: DataFrame) -> DataFrame:
    """Return the latest version of each report and set its ``action``.

    Only stored rows have a non-null ``action`` on input, so it also breaks ties in their favor on redelivery.
    """
    latest = latest_per_key(
        rows, ["tamainid"], [*_VERSION_ORDER, "action"], was_stored="count(action) > 0"
    )
    return latest.selectExpr(
        "* EXCEPT (action, was_stored)",
        "coalesce(action, IF(was_stored, 'updated', 'inserted')) AS action",
    )
