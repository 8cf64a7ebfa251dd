"""Queries that load, validate and aggregate the typed feeds."""

from pyspark.sql import DataFrame, SparkSession

from lakesift.datasets import INCIDENTS
from lakesift.feeds import incidents, weather
from lakesift.feeds.report_table import ReportTable
from lakesift.feeds.weather_table import WeatherTable
from lakesift.plans.routing import is_routed_to
from lakesift.queries.inputs import (
    MID_2024,
    START_OF_2024,
    load_landing_archive,
    build_period_filters,
    extract_and_open,
    create_scratch_database,
    table,
)
from lakesift.storage.workspace import new_scratch_location

# Report columns selected by the queries on current-report tables.
REPORT_HIGHLIGHTS = (
    "crash_date",
    "injuries",
    "numpassengers",
    "vehicle_type",
    "location_description",
)


def upsert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered files into the table of current crash reports, and return the result."""
    report_table = ReportTable(spark, new_scratch_location(spark, "reports"))
    report_table.start_from(table(spark, data_dir, "crash_incidents"))
    deliveries = load_landing_archive(spark, data_dir).where(is_routed_to(INCIDENTS))
    files = extract_and_open(deliveries)
    timestamped_files = files.with_files(
        files.files.join(deliveries.files.select("key", "arrived_at"), "key")
    )
    report_table.merge(timestamped_files, "arrived_at", batch_name="landing")
    return report_table.reports.read().select(
        "tamainid", "action", "version_at", "source_file", *REPORT_HIGHLIGHTS
    )


def merge_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the table of current weather readings in three batches, and return the result."""
    feed = table(spark, data_dir, "weather_readings")
    weather_table = WeatherTable(spark, new_scratch_location(spark, "weather"))
    for batch_no, period_filter in enumerate(
        build_period_filters("received_at", START_OF_2024, MID_2024), 1
    ):
        weather_table.load(feed.where(period_filter), f"batch-{batch_no}")
    measure_columns = (
        "tempout",
        "outhum",
        "windspeed",
        "winddir",
        "bar",
        "rain",
        "arcint",
    )
    return weather_table.readings.read().select(
        "town_id",
        "reading_at",
        "reading_month",
        "record_id",
        "received_at",
        "first_received_at",
        *measure_columns,
    )


def incidents_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crash records with parsed dates, times and flags, from a catalog table partitioned by month."""
    feed = table(spark, data_dir, "crash_incidents")
    location = new_scratch_location(spark, "typed-reports")
    return incidents.write_typed_reports(
        feed, create_scratch_database(spark), "typed_reports", location
    ).drop("crash_month")


def incidents_child_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the crash records into a flat parent table plus child tables for lists, and return the child rows."""
    feed = table(spark, data_dir, "crash_incidents")
    return incidents.write_normalized_tables(
        feed, new_scratch_location(spark, "flat-reports")
    )


def weather_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the weather records and return one row per rule violation, read back from the quarantine."""
    feed = table(spark, data_dir, "weather_readings")
    quarantined = weather.validate_readings(
        feed, new_scratch_location(spark, "checked")
    )
    return quarantined.selectExpr(
        "record_id", "explode(broken_rules) AS rule_name", "town_id"
    )


def incident_field_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crash records whose redundant fields are inconsistent with each other."""
    return incidents.find_inconsistencies(table(spark, data_dir, "crash_incidents"))


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each station's time series of readings."""
    return weather.find_gaps(table(spark, data_dir, "weather_readings"))


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature, rain and wind by town and day."""
    return weather.daily_summary(table(spark, data_dir, "weather_readings"))


def incident_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate crashes and casualties by town, month and reported weather."""
    return incidents.monthly_summary(table(spark, data_dir, "crash_incidents"))


def incidents_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each crash to its town's latest weather reading within the preceding hour (as-of join)."""
    crashes = table(spark, data_dir, "crash_incidents")
    readings = table(spark, data_dir, "weather_readings")
    return incidents.join_latest_weather(crashes, readings)
