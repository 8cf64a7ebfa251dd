"""Queries that discover the files, tables, schemas, statistics and history of the bucket's input tree."""

from pyspark.sql import DataFrame, SparkSession

from lakesift.datasets import INPUT_FOLDER
from lakesift.discovery import (
    drift,
    estimates,
    families,
    headers,
    profiles,
    schemas,
    tables,
)
from lakesift.queries.inputs import extract_archive, load_lake_archive, extract_and_open
from lakesift.sources.fileset import FILE_NAME, FOLDER
from lakesift.sources.listing import list_tree


def list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in the tree with its size, including empty and hidden files."""
    files = list_tree(
        spark, extract_archive(load_lake_archive(spark, data_dir)), INPUT_FOLDER
    ).files
    return files.selectExpr(
        "key AS object_key",
        f"{FOLDER} AS folder",
        f"{FILE_NAME} AS file_name",
        "size_bytes",
    )


def classify_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file as CSV, JSON Lines, empty or unknown based on its first line."""
    return extract_and_open(load_lake_archive(spark, data_dir)).files.selectExpr(
        "key AS object_key", "classification", "field_count"
    )


def group_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files into tables by folder and, for CSV, by identical header."""
    return tables.group_tables(load_lake_archive(spark, data_dir).open().files).drop(
        "table_id", "size_bytes"
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of every CSV table from a full scan of its parts."""
    return schemas.infer_csv_columns(load_lake_archive(spark, data_dir).open()).drop(
        "value_count"
    )


def infer_schema_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer CSV column types from a sample of the first ten records of each file."""
    columns = schemas.infer_csv_columns(
        extract_and_open(load_lake_archive(spark, data_dir)), sample_records=10
    )
    return columns.selectExpr(
        "folder",
        "header",
        "column_no",
        "column_name",
        "value_count AS sampled_values",
        "data_type AS sampled_type",
    )


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the nested schema of every JSON Lines table, with fields in document order."""
    return schemas.infer_json_fields(load_lake_archive(spark, data_dir).open())


def table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact record count and size of every table."""
    return tables.table_statistics(load_lake_archive(spark, data_dir).open()).drop(
        "table_id"
    )


def estimate_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the record count and size of every table by sampling byte ranges across each large file."""
    return estimates.estimate_table_sizes(
        extract_and_open(load_lake_archive(spark, data_dir))
    )


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every CSV header field to its lowercase catalog name, and report name collisions."""
    return headers.header_names(load_lake_archive(spark, data_dir).open())


def detect_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the delimiter of each delimited file: comma, semicolon, tab or pipe."""
    return headers.detect_delimiters(
        load_lake_archive(spark, data_dir).open()
    ).withColumnRenamed("key", "object_key")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every CSV column: nulls, distinct values, range, narrowest safe type and candidate keys."""
    return profiles.exact_profile(load_lake_archive(spark, data_dir).open())


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts and quantiles of every CSV column using sketches."""
    return profiles.approximate_profile(load_lake_archive(spark, data_dir).open())


def type_widening_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first file that widened each CSV column's type, with an example value that did not fit."""
    return drift.find_type_widening_files(
        load_lake_archive(spark, data_dir).open(), "created_at"
    ).withColumnRenamed("key", "object_key")


def schema_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tables that share 70 percent of their column names, directly or transitively."""
    return families.cluster_tables_by_schema(load_lake_archive(spark, data_dir).open())
