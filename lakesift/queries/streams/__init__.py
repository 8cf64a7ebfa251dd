"""Queries that run the streaming jobs by replaying the data according to its arrival time.

The data is delivered in three periods. After each one, a new streaming query resumes from the checkpoint, processes
all available data and stops.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from lakesift.catalog.crawler import Crawler
from lakesift.datasets import INCIDENTS, INPUT_FOLDER, TABLE_PREFIX, WEATHER
from lakesift.discovery.schemas import summarize_tables
from lakesift.discovery.tables import group_tables
from lakesift.queries import inputs
from lakesift.queries.feeds import REPORT_HIGHLIGHTS
from lakesift.queries.inputs import (
    MID_2024,
    START_OF_2024,
    load_lake_archive,
    load_landing_archive,
    build_period_filters,
    table,
)
from lakesift.sinks.csv import read_csv
from lakesift.sources.archive import Archive
from lakesift.storage.workspace import new_scratch_location, create_small_dataframe
from lakesift.streaming.conversion import (
    start_conversion_stream,
    start_deduplicated_conversion_stream,
)
from lakesift.streaming.feeds import CrashReportStream, HourlyWeatherStream
from lakesift.streaming.runner import TriggerConfig, read_feed_stream

_CRAWLED_COLUMNS_SCHEMA = (
    "folder string, header string, column_name string, data_type string, "
    "filled bigint, file_count bigint, record_count bigint"
)


def stream_etl_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the weather part files as they arrive and return the CSV output."""
    output_dir = new_scratch_location(spark, "output")
    state_dir = new_scratch_location(spark, "stream-state")
    landing_archive = load_landing_archive(spark, data_dir)
    _replay_files(
        landing_archive,
        "arrived_at",
        lambda root: start_conversion_stream(
            spark, WEATHER, root, output_dir, state_dir
        ),
    )
    schema = StructType(
        [StructField("file_name", StringType()), *WEATHER.mapping.flat_schema]
    )
    return read_csv(spark, output_dir, schema)


def stream_etl_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the crash reports as they arrive, dropping duplicate lines, and return the CSV output."""
    output_dir = new_scratch_location(spark, "output")
    state_dir = new_scratch_location(spark, "stream-state")
    landing_archive = load_landing_archive(spark, data_dir)
    _replay_files(
        landing_archive,
        "arrived_at",
        lambda root: start_deduplicated_conversion_stream(
            spark, INCIDENTS, root, output_dir, state_dir
        ),
    )
    return inputs.replace_dots_in_names(
        read_csv(spark, output_dir, INCIDENTS.mapping.flat_schema)
    )


def stream_upsert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the entire crash feed as a stream and return the table of current reports."""
    stream = CrashReportStream(spark, new_scratch_location(spark, "live-reports"))
    _replay_feed(table(spark, data_dir, "crash_incidents"), stream.follow)
    return stream.reports.read().select(
        "tamainid",
        "record_id",
        "received_at",
        "first_received_at",
        "versions",
        "town_id",
        *REPORT_HIGHLIGHTS
    )


def stream_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire weather feed and return the hourly aggregates, including late record counts."""
    stream = HourlyWeatherStream(spark, new_scratch_location(spark, "live-weather"))
    _replay_feed(table(spark, data_dir, "weather_readings"), stream.follow)
    return stream.hours.read().drop("reading_month")


def _replay_files(
    archive: Archive, arrival_column: str, start: Callable[[str], StreamingQuery]
) -> None:
    root = new_scratch_location(archive.files.sparkSession, "files")
    for period_filter in build_period_filters(arrival_column, START_OF_2024, MID_2024):
        archive.where(period_filter).extract(root)
        start(root).awaitTermination()


def _replay_feed(feed: DataFrame, start: Callable[[DataFrame], StreamingQuery]) -> None:
    feed_dir = new_scratch_location(feed.sparkSession, "feed")
    for period_filter in build_period_filters("received_at", START_OF_2024, MID_2024):
        feed.where(period_filter).write.mode("append").parquet(feed_dir)
        start(
            read_feed_stream(feed.sparkSession, feed_dir, feed.schema, TriggerConfig())
        ).awaitTermination()
