"""Helpers that load the query input tables as DataFrames or file sets, or extract them to physical folders."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from lakesift.catalog.crawler import Crawler
from lakesift.catalog.database import Database
from lakesift.concurrency import parallel_map
from lakesift.datasets import INPUT_FOLDER, TABLE_PREFIX, Dataset
from lakesift.functions.sql import literals, names_where
from lakesift.plans.conversion import register_dataset
from lakesift.plans.routing import routed_dataset
from lakesift.sinks.links import link_files
from lakesift.sources.archive import Archive
from lakesift.sources.folder import FolderFiles, open_folder
from lakesift.storage import locations
from lakesift.storage.workspace import new_scratch_location

# Cutoff timestamps used to replay scheduled runs.
MID_2023 = "TIMESTAMP_NTZ '2023-07-01 00:00:00'"
START_OF_2024 = "TIMESTAMP_NTZ '2024-01-01 00:00:00'"
MID_2024 = "TIMESTAMP_NTZ '2024-07-01 00:00:00'"

IS_LIVE = "deleted_at IS NULL"
EXPORT_FOLDER = "data/exports"

_LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"
_FILES_SCHEMA = "file_id bigint, crlf boolean, final_newline boolean"
_SCHEMAS = {
    "landing_files": f"{_FILES_SCHEMA}, file_name string, arrived_at timestamp_ntz",
    "landing_lines": _LINES_SCHEMA,
    "lake_files": f"{_FILES_SCHEMA}, object_key string, created_at timestamp_ntz, deleted_at timestamp_ntz",
    "lake_lines": _LINES_SCHEMA,
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read.schema(_SCHEMAS[name]) if name in _SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def is_present_at(timestamp: str) -> str:
    return f"created_at <= {timestamp} AND (deleted_at IS NULL OR deleted_at > {timestamp})"


def build_period_filters(column: str, *cutoffs: str) -> list[str]:
    """Build predicates that split rows by a time column: before the first cutoff, between cutoffs, and the rest."""
    lower_bounds = ["true", *(f"{column} >= {cutoff}" for cutoff in cutoffs)]
    upper_bounds = [*(f"{column} < {cutoff}" for cutoff in cutoffs), "true"]
    return [f"{lower} AND {upper}" for lower, upper in zip(lower_bounds, upper_bounds)]


def load_landing_archive(spark: SparkSession, data_dir: str) -> Archive:
    """Load the flat landing folder in which deliveries arrive."""
    files = table(spark, data_dir, "landing_files").withColumnRenamed(
        "file_name", "key"
    )
    return Archive(files, table(spark, data_dir, "landing_lines"))


def load_lake_archive(
    spark: SparkSession, data_dir: str, snapshot_filter: str = IS_LIVE
) -> Archive:
    """Load the current or a point-in-time snapshot of the bucket's input tree, excluding folder markers."""
    files = table(spark, data_dir, "lake_files").withColumnRenamed("object_key", "key")
    files = files.where(
        f"startswith(key, '{INPUT_FOLDER}/') AND NOT endswith(key, '/') AND {snapshot_filter}"
    )
    return Archive(files, table(spark, data_dir, "lake_lines"))


def load_exports_archive(spark: SparkSession, data_dir: str) -> Archive:
    """Load the live files of the second bucket, which holds one folder of CSV exports per town."""
    files = table(spark, data_dir, "export_files").withColumnRenamed(
        "object_key", "key"
    )
    files = files.where(
        f"startswith(key, '{EXPORT_FOLDER}/') AND NOT endswith(key, '/') AND {IS_LIVE}"
    )
    return Archive(files, table(spark, data_dir, "export_lines"))


def extract_archive(archive: Archive) -> str:
    """Extract the archive to a new scratch folder and return its root path."""
    root = new_scratch_location(archive.files.sparkSession, "files")
    archive.extract(root)
    return root


def extract_snapshots(
    spark: SparkSession, data_dir: str, *snapshot_filters: str
) -> list[str]:
    """Extract one bucket snapshot per filter and return their root paths.

    Files shared between snapshots are written once and linked, so treat the snapshots as read-only.
    """
    bucket = load_lake_archive(spark, data_dir, "true")
    filters_by_folder = {
        f"state-{index}": condition for index, condition in enumerate(snapshot_filters)
    }
    files = (
        bucket.files.selectExpr("*", f"{names_where(filters_by_folder)} AS trees")
        .selectExpr(
            "*", "concat(get(trees, 0), '/', key) AS source", "explode(trees) AS tree"
        )
        .selectExpr("* EXCEPT (key)", "concat(tree, '/', key) AS key")
    )
    root = extract_archive(Archive(files.where("key = source"), bucket.lines))
    link_files(files.where("key != source"), root)
    return [locations.join_path(root, folder) for folder in filters_by_folder]


def create_bucket_crawler(database: Database) -> Crawler:
    """Create a crawler with a fixed name, so that it retains ownership of its tables across bucket snapshots."""
    return Crawler(database, TABLE_PREFIX, name="bucket")


def extract_and_open(archive: Archive) -> FolderFiles:
    return open_folder(archive.files.sparkSession, extract_archive(archive))


def create_scratch_database(spark: SparkSession) -> Database:
    """Create an empty, uniquely named database to isolate each run's tables."""
    database = Database(spark, f"demo_{uuid.uuid4().hex}")
    database.create(new_scratch_location(spark, "database"))
    return database


def create_dataset_tables(
    spark: SparkSession, data_dir: str, *datasets: Dataset
) -> Database:
    """Extract the deliveries into per-dataset folders and register each dataset's table in a new database."""
    deliveries = load_landing_archive(spark, data_dir)
    routed_files = deliveries.files.where(
        f"{routed_dataset()} IN ({literals(dataset.name for dataset in datasets)})"
    )
    routed_files = routed_files.selectExpr(
        "* EXCEPT (key)",
        f"concat_ws('/', '{INPUT_FOLDER}', {routed_dataset()}, key) AS key",
    )
    files = extract_and_open(Archive(routed_files, deliveries.lines))
    database = create_scratch_database(spark)
    parallel_map(
        spark, lambda dataset: register_dataset(database, files, dataset), datasets
    )
    return database


def replace_dots_in_names(df: DataFrame) -> DataFrame:
    """Rename flattened columns such as ``geo_location.lat`` so that they need no quoting."""
    return df.toDF(*(name.replace(".", "_") for name in df.columns))
