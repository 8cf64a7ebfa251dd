"""Queries that stage, validate, split and compact delivered files."""

from pyspark.sql import DataFrame, SparkSession

from lakesift.datasets import INCIDENTS, WEATHER
from lakesift.discovery import deliveries, drift, headers
from lakesift.plans import reshape, validation
from lakesift.plans.routing import is_delivery_of, is_routed_to, route_deliveries
from lakesift.queries.inputs import (
    extract_archive,
    load_lake_archive,
    load_landing_archive,
    extract_and_open,
)
from lakesift.storage.workspace import new_scratch_location


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy each landing file to its dataset's folder, based on the file name."""
    return route_deliveries(
        spark,
        extract_archive(load_landing_archive(spark, data_dir)),
        new_scratch_location(spark, "bucket"),
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weather deliveries that are excluded from the weather table, with the reason for each."""
    return headers.detect_header_drift(
        load_landing_archive(spark, data_dir).where(is_routed_to(WEATHER)).open(),
        WEATHER.header,
    )


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert both datasets and return the quarantined records with their line number and rejection reason."""
    output_path = new_scratch_location(spark, "output")
    quarantine_path = new_scratch_location(spark, "quarantine")
    quarantined = validation.convert_with_quarantine(
        extract_and_open(load_landing_archive(spark, data_dir)),
        output_path,
        quarantine_path,
    )
    return quarantined.withColumnRenamed("source_file", "file_name")


def cast_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of each numeric column that the two fixed mappings cast to null, by cause."""
    return validation.audit_cast_losses(load_landing_archive(spark, data_dir).open())


def json_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crash report fields with conflicting JSON types, and the first file in which each type appears."""
    return drift.find_json_kind_conflicts(
        load_landing_archive(spark, data_dir).open().where(is_delivery_of(INCIDENTS)),
        "arrived_at",
    )


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries that duplicate an earlier file under a different name."""
    duplicates = deliveries.find_duplicate_files(
        load_landing_archive(spark, data_dir).open(), "arrived_at"
    )
    return duplicates.withColumnsRenamed(
        {"key": "file_name", "original": "original_name"}
    )


def overlapping_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of weather parts that share records, and count the rows a plain conversion would duplicate."""
    files = load_landing_archive(spark, data_dir).open().where(is_delivery_of(WEATHER))
    return deliveries.find_overlapping_files(files).withColumnRenamed(
        "key", "file_name"
    )


def split_csv_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the weather files into parts of 200 records, and return metrics for the written parts."""
    files = extract_and_open(
        load_landing_archive(spark, data_dir).where(is_routed_to(WEATHER))
    ).where(WEATHER.has_layout)
    output_path = new_scratch_location(spark, "output")
    reshape.split_files(files, output_path, records_per_part=200)
    return reshape.measure_parts(spark, output_path).withColumnRenamed(
        "source_key", "file_name"
    )


def compact_small_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each table in the bucket into files of about 32 KiB, and return metrics for the compacted files."""
    files = extract_and_open(load_lake_archive(spark, data_dir))
    return reshape.compact_files(
        files, new_scratch_location(spark, "output"), target_bytes=32768
    ).drop("key")
