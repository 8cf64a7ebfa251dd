"""Queries that crawl the bucket into the catalog, track changes over time, and read from the catalog."""

import functools
import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from lakesift.catalog.crawler import CrawlResult, Crawler
from lakesift.catalog.database import Database
from lakesift.catalog.preview import preview_crawl
from lakesift.concurrency import parallel_map
from lakesift.datasets import INPUT_FOLDER, TABLE_PREFIX, build_schema
from lakesift.functions.csv_text import DELIMITERS
from lakesift.functions.sql import literal, literals, aliased_columns
from lakesift.operators.joins import join_summary
from lakesift.plans.publish import publish_tables
from lakesift.queries.inputs import (
    IS_LIVE,
    MID_2024,
    START_OF_2024,
    create_bucket_crawler,
    extract_archive,
    load_lake_archive,
    is_present_at,
    create_scratch_database,
    extract_snapshots,
)
from lakesift.sources.fileset import table_id
from lakesift.storage.workspace import (
    materialize,
    new_scratch_location,
    create_small_dataframe,
)

log = logging.getLogger(__name__)

# Header fields of a rain gauge export and the types its consumers expect.
_GAUGE_COLUMNS = {
    "GaugeID": "long",
    "ReadAt": "string",
    "Rain": "double",
    "Tips": "long",
    "Battery": "double",
    "Status": "string",
}
# Header fields and types of the parking tickets, followed by the partition filters of three consumers.
_TICKET_COLUMNS = {
    "TicketNo": "long",
    "IssuedAt": "string",
    "Street": "string",
    "PostCode": "long",
    "Fine": "double",
    "Paid": "string",
}
_TICKET_PARTITION_FILTERS = (
    "year = '2024'",
    "ward IN ('old town', '7')",
    "year = '2023' AND ward = 'east'",
)


def crawl_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the input tree and return every discovered table with its registered name."""
    crawl = _crawl_lake(spark, data_dir, create_scratch_database(spark))
    return crawl.found_tables.selectExpr(
        "folder",
        "header",
        "classification",
        "file_count",
        "record_count",
        "array_size(columns) AS column_count",
        "registered",
        "base_name",
        "table_name",
    )


def recrawl_deprecate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three crawls and return every table's status and catalog statistics after each one."""
    database = create_scratch_database(spark)
    crawls = _crawl_snapshots(
        database,
        data_dir,
        is_present_at(START_OF_2024),
        is_present_at(MID_2024),
        IS_LIVE,
    )
    reports = [
        crawl.tables.select("table_name", "status")
        .join(database.tables(), "table_name")
        .selectExpr(
            f"{crawl_no} AS crawl_no",
            "folder",
            "header",
            "status",
            "file_count",
            "record_count",
        )
        for crawl_no, crawl in enumerate(crawls, 1)
    ]
    return functools.reduce(DataFrame.union, reports)


def publish_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every crawled table as Parquet using its catalog types, and return metrics for each leaf column."""
    source_database = create_scratch_database(spark)
    _crawl_lake(spark, data_dir, source_database)
    publication = publish_tables(
        source_database,
        create_scratch_database(spark),
        new_scratch_location(spark, "published"),
    )
    return publication.leaf_measures().drop("table_name")


def discover_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register Hive-style ``name=value`` folders as table partitions, and return the partitions."""
    root = extract_archive(load_lake_archive(spark, data_dir))
    partitions = (
        Crawler(create_scratch_database(spark), TABLE_PREFIX, partitioned=True)
        .crawl(root, INPUT_FOLDER)
        .partitions
    )
    totals = partitions.groupBy("table_id").agg(
        *aliased_columns(table_partitions="count(*)", table_records="sum(record_count)")
    )
    return join_summary(partitions, totals, ["table_id"]).selectExpr(
        "partition_folder AS folder",
        "header",
        "folder AS root_folder",
        "partition_keys",
        "partition_values",
        "file_count",
        "record_count",
        "table_partitions",
        "table_records",
    )


def preview_recrawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the catalog as of the start of 2024 with the current bucket, without recrawling."""
    crawler = create_bucket_crawler(create_scratch_database(spark))
    previous_root, current_root = extract_snapshots(
        spark, data_dir, is_present_at(START_OF_2024), IS_LIVE
    )
    crawler.crawl(previous_root, INPUT_FOLDER)
    return preview_crawl(crawler, current_root, INPUT_FOLDER)


def _crawl_lake(spark: SparkSession, data_dir: str, database: Database) -> CrawlResult:
    return Crawler(database, TABLE_PREFIX).crawl(
        extract_archive(load_lake_archive(spark, data_dir)), INPUT_FOLDER
    )


def _get_registered_name(crawl: CrawlResult, condition: str) -> str | None:
    """Look up a table's name in the crawl result, which avoids describing every table in the catalog."""
    row = crawl.tables.where(condition).select("table_name").first()
    return row and row.table_name


def _crawl_snapshots(
    database: Database, data_dir: str, *snapshot_filters: str
) -> Iterator[CrawlResult]:
    for root in extract_snapshots(database.spark, data_dir, *snapshot_filters):
        yield create_bucket_crawler(database).crawl(root, INPUT_FOLDER)
