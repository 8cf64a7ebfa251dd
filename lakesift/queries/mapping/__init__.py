"""Queries that apply, propose, validate and run column mappings."""

import logging

from pyspark.sql import DataFrame, SparkSession

from lakesift.catalog.crawler import Crawler
from lakesift.datasets import INPUT_FOLDER, TABLE_PREFIX
from lakesift.discovery.evidence import collect_evidence
from lakesift.discovery.lineage import column_lineage, align_to_current_names
from lakesift.discovery.renames import suggest_renames
from lakesift.discovery.schemas import default_mappings, summarize_tables
from lakesift.discovery.tables import group_tables
from lakesift.feeds.incidents import ARRAY_FIELDS
from lakesift.functions.sql import aliased_columns
from lakesift.operators.mapping import apply_mapping
from lakesift.plans.bulk import convert_tree
from lakesift.plans.outputs import NON_EMPTY_FIELD_COUNT
from lakesift.plans.stored_jobs import StoredJobs
from lakesift.plans.sync import SyncedOutput
from lakesift.queries import inputs
from lakesift.queries.inputs import (
    IS_LIVE,
    START_OF_2024,
    extract_archive,
    load_lake_archive,
    is_present_at,
    create_scratch_database,
    table,
)
from lakesift.storage.workspace import materialize, new_scratch_location

log = logging.getLogger(__name__)

_RECORD_ID_ENTRY = ("record_id", "long", "record_id", "long")
_INTEGER_COLUMNS = (
    "outhum",
    "windspeed",
    "hispeed",
    "inhum",
    "windsamp",
    "windtx",
    "issrecpt",
    "arcint",
)


def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, rename, cast, flatten and nest the fields of the crash feed with a single mapping."""
    mapping = [
        _RECORD_ID_ENTRY,
        ("tamainid", "long", "report_id", "string"),
        ("numpassengers", "int", "passengers", "long"),
        ("year", "string", "crash_year", "short"),
        ("zone", "string", "zone_no", "int"),
        ("geo_location.lat", "double", "latitude", "double"),
        ("geo_location.lon", "double", "longitude", "double"),
        ("vehicle_type", "array", "vehicles", "string"),
        ("lat2", "double", "rough.lat", "double"),
        ("lon2", "double", "rough.lon", "double"),
        ("speed_limit", "int", "speed_limit", "int"),
    ]
    return apply_mapping(table(spark, data_dir, "crash_incidents"), mapping)


def map_cast_narrow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast the integer weather columns to 16 bits and list the columns that overflowed in each row."""
    downcast_entries = [(name, "long", name, "short") for name in _INTEGER_COLUMNS]
    mapping = [
        _RECORD_ID_ENTRY,
        ("rowid", "string", "rowid", "string"),
        *downcast_entries,
    ]
    return apply_mapping(
        table(spark, data_dir, "weather_readings"), mapping, lost_column="overflowed"
    )


def map_flatten_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each crash's ``geo_location`` struct into columns alongside the top-level ``lat`` and ``lon``."""
    source_fields = ("lat", "lon", "geo_location.lat", "geo_location.lon")
    mapping = [
        _RECORD_ID_ENTRY,
        *(
            (source, "double", source.replace(".", "_"), "double")
            for source in source_fields
        ),
    ]
    return apply_mapping(table(spark, data_dir, "crash_incidents"), mapping)


def map_array_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the five array columns of each crash record as compact JSON, which CSV can store losslessly."""
    mapping = [
        _RECORD_ID_ENTRY,
        *((name, "array", name, "string") for name in ARRAY_FIELDS),
    ]
    return apply_mapping(table(spark, data_dir, "crash_incidents"), mapping)


def propose_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default mapping to flat CSV for every table that a crawl would register."""
    file_set = load_lake_archive(spark, data_dir).open()
    tables = summarize_tables(group_tables(file_set.files), collect_evidence(file_set))
    return default_mappings(tables).drop("table_id", "path")


def validate_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every stored mapping entry against the data's current schemas."""
    return _load_stored_jobs(spark, data_dir).validate(
        load_lake_archive(spark, data_dir).open()
    )


def run_mapping_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stored jobs, each writing to its own CSV folder, and return metrics for every output column."""
    result = _load_stored_jobs(spark, data_dir).run(
        load_lake_archive(spark, data_dir).open(), new_scratch_location(spark, "output")
    )
    if log.isEnabledFor(logging.INFO):
        for job in result.outcomes.where("outcome != 'written'").toLocalIterator():
            log.info("job %s wrote nothing: %s", job.job_name, job.outcome)
    return result.column_measures


def convert_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the directory tree, flatten every table with its default mapping, and summarize the CSV output."""
    crawler = Crawler(create_scratch_database(spark), TABLE_PREFIX)
    root = extract_archive(load_lake_archive(spark, data_dir))
    return convert_tree(
        crawler, root, INPUT_FOLDER, new_scratch_location(spark, "output")
    ).summary.drop("target")


def sync_converted_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the output from the start-of-2024 snapshot to the current one and report row count changes per table."""
    output = SyncedOutput(spark, new_scratch_location(spark, "output"))
    crawler = inputs.create_bucket_crawler(create_scratch_database(spark))
    snapshot_metrics = []
    for root in inputs.extract_snapshots(
        spark, data_dir, is_present_at(START_OF_2024), IS_LIVE
    ):
        actions = output.sync(crawler, root, INPUT_FOLDER)
        part_metrics = (
            output.rows()
            .groupBy("part")
            .agg(
                *aliased_columns(
                    row_count="count(*)", filled=f"sum({NON_EMPTY_FIELD_COUNT})"
                )
            )
        )
        snapshot_metrics.append(
            materialize(
                part_metrics.join(
                    output.ledger().select("part", "table_id", "key"), "part"
                )
            )
        )
    before, after = snapshot_metrics
    changes = (
        before.selectExpr("key", "table_id", "row_count AS earlier_count")
        .join(after, ["key", "table_id"], "full")
        .groupBy("table_id")
        .agg(
            *aliased_columns(
                rows_before="sum(earlier_count)",
                rows_removed="sum(IF(row_count IS NULL, earlier_count, 0))",
                rows_added="sum(IF(earlier_count IS NULL, row_count, 0))",
                rows_after="sum(row_count)",
                filled_cells="sum(filled)",
            )
        )
    )
    return actions.join(changes, "table_id", "left").drop("table_id").fillna(0)


def match_renamed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect column renames in folders whose header changed, and report the mapping entries that need updating."""
    return _load_stored_jobs(spark, data_dir).affected_by(
        suggest_renames(load_lake_archive(spark, data_dir).open(), "created_at")
    )


def trace_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each column in each town's earlier export headers to its current name, or mark it as dropped."""
    return column_lineage(
        inputs.load_exports_archive(spark, data_dir).open(), "created_at"
    ).drop("table_id")


def scan_evolving_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return export records as JSON using their folder's latest column names, with dropped columns kept separately."""
    file_set = inputs.load_exports_archive(spark, data_dir).open()
    records = align_to_current_names(
        file_set, column_lineage(file_set, "created_at"), "folder", "key"
    )
    return records.select(
        "folder",
        *aliased_columns(
            object_key="key", current="to_json(current)", dropped="to_json(dropped)"
        ),
    )


def _load_stored_jobs(spark: SparkSession, data_dir: str) -> StoredJobs:
    return StoredJobs(
        table(spark, data_dir, "mapping_jobs"),
        table(spark, data_dir, "mapping_entries"),
    )
