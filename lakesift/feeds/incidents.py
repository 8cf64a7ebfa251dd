"""Parse, flatten, validate and aggregate the crash feed.

Feed rows have ``record_id``, ``town_id`` and ``received_at`` before the report's fields. Rows with the same
``record_id`` are duplicates, and amended versions of a report share its ``tamainid``.
"""

from pyspark.sql import DataFrame

from lakesift.catalog.database import Database
from lakesift.concurrency import run_concurrently
from lakesift.datasets import REPORT_FIELDS
from lakesift.feeds.weather import get_latest_readings
from lakesift.functions.numbers import parse_integer
from lakesift.functions.sql import literal, aliased_columns, names_where, with_computed
from lakesift.functions.times import (
    parse_date,
    parse_date_and_time,
    parse_utc_timestamp,
)
from lakesift.operators.joins import asof_join
from lakesift.operators.versions import (
    DELIVERY_ORDER,
    deduplicate_records,
    latest_per_key,
)
from lakesift.storage import locations
from lakesift.storage.parquet import write_and_read_parquet

ARRAY_FIELDS = tuple(
    name for name, field_type in REPORT_FIELDS.items() if field_type == "array"
)
CRASH_DAY = parse_date("ta_date")
CRASH_LOCAL_TIME = parse_date_and_time("ta_date", "ta_time")
CRASH_MONTH = f"IF({CRASH_DAY} IS NULL, 'unknown', left(ta_date, 7))"


def parse_yes_no(text: str) -> str:
    """Parse yes/no as a boolean, ignoring case and surrounding spaces. Other values become null."""
    return f"(CASE lower(trim({text})) WHEN 'yes' THEN true WHEN 'no' THEN false END)"


def _flag_contradicts_count(flag: str, count: str) -> str:
    return f"IF({parse_yes_no(flag)}, {count} = 0, NOT {parse_yes_no(flag)} AND {count} > 0)"


# Each check is a predicate that is true when redundant fields disagree.
CONSISTENCY_CHECKS = {
    "point": "NOT (lat <=> geo_location.lat AND lon <=> geo_location.lon)",
    "vehicles": " OR ".join(
        f"NOT vehicle{number} <=> get(vehicle_type, {number - 1})"
        for number in range(1, 6)
    ),
    "calendar": " OR ".join(
        f"(crash_day IS NOT NULL AND {part} IS NOT NULL AND NOT {parse_integer(part)} <=> {part}(crash_day))"
        for part in ("year", "month")
    ),
    "fatalities": _flag_contradicts_count("fatalities", "fatality"),
    "injuries": _flag_contradicts_count("injuries", "possblinj"),
}


def get_latest_reports(feed: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each report with a non-null ID, selecting the given columns."""
    reports = feed.where("tamainid IS NOT NULL").select(
        "tamainid", *DELIVERY_ORDER, *columns
    )
    return latest_per_key(reports, ["tamainid"]).select("tamainid", *columns)


def parse_reports(feed: DataFrame) -> DataFrame:
    """Return deduplicated records with typed dates, timestamps and flags. Unparseable values become null."""
    typed_reports = feed.select(
        "record_id",
        "tamainid",
        "town_id",
        *aliased_columns(
            crash_day=CRASH_DAY,
            crash_local=CRASH_LOCAL_TIME,
            crash_utc=parse_utc_timestamp("crash_date"),
            has_injuries=parse_yes_no("injuries"),
            has_fatalities=parse_yes_no("fatalities"),
            in_work_area=parse_yes_no("workarea"),
            pedestrians=parse_integer("numpedestrians", "int"),
            latitude="geo_location.lat",
            longitude="geo_location.lon",
            vehicle_type="vehicle_type",
            crash_month=CRASH_MONTH,
        ),
    )
    return deduplicate_records(typed_reports)


def write_typed_reports(
    feed: DataFrame, database: Database, table: str, location: str
) -> DataFrame:
    """Write the typed reports as a new Parquet table partitioned by month, register it and return it."""
    reports = parse_reports(feed)
    reports.hint("rebalance", "crash_month").write.partitionBy("crash_month").parquet(
        location
    )
    return database.add_parquet_table(table, location, reports.schema, "crash_month")


def write_normalized_tables(feed: DataFrame, output: str) -> DataFrame:
    """Write the flat ``reports`` table and one child table per array field under ``lists``; return the child rows.

    Each child row has its parent's ``record_id`` and its ``element_no``, so the arrays can be rebuilt exactly.
    """
    parents = deduplicate_records(feed.drop(*ARRAY_FIELDS)).selectExpr(
        "* EXCEPT (geo_location)",
        "geo_location.lat AS geo_location_lat",
        "geo_location.lon AS geo_location_lon",
    )
    stack_args = ", ".join(f"{literal(name)}, {name}" for name in ARRAY_FIELDS)
    children = (
        deduplicate_records(feed.select("record_id", "tamainid", *ARRAY_FIELDS))
        .selectExpr(
            "record_id",
            "tamainid",
            f"stack({len(ARRAY_FIELDS)}, {stack_args}) AS (list_name, elements)",
        )
        .selectExpr("*", "array_size(elements) AS list_size")
        .selectExpr(
            "* EXCEPT (elements)", "posexplode(elements) AS (place, element_value)"
        )
        .selectExpr(
            "record_id",
            "list_name",
            "place + 1 AS element_no",
            "tamainid",
            "element_value",
            "list_size",
        )
    )
    _, stored_children = run_concurrently(
        feed.sparkSession,
        lambda: parents.write.parquet(locations.join_path(output, "reports")),
        lambda: write_and_read_parquet(
            children, locations.join_path(output, "lists"), "list_name"
        ),
    )
    return stored_children


def find_inconsistencies(feed: DataFrame) -> DataFrame:
    """Return one row per record and failed check. Deduplication runs last, so only failures are shuffled."""
    return (
        with_computed(feed, crash_day=CRASH_DAY)
        .selectExpr(
            "record_id",
            f"explode({names_where(CONSISTENCY_CHECKS)}) AS check_name",
            "tamainid",
        )
        .distinct()
    )


def monthly_summary(feed: DataFrame) -> DataFrame:
    """Aggregate crashes and casualties by town, month and reported weather, using each report's latest version."""
    weather_condition = "coalesce(nullif(upper(trim(weather)), ''), 'UNKNOWN')"
    return (
        get_latest_reports(
            feed,
            "town_id",
            "ta_date",
            "weather",
            "injuries",
            "possblinj",
            "fatality",
            "vehicle_type",
        )
        .where("town_id IS NOT NULL")
        .groupBy(
            "town_id", *aliased_columns(crash_month=CRASH_MONTH, sky=weather_condition)
        )
        .agg(
            *aliased_columns(
                crashes="count(*)",
                injury_crashes=f"count_if({parse_yes_no('injuries')})",
                people_hurt="sum(coalesce(possblinj, 0))",
                people_killed="sum(coalesce(fatality, 0))",
                vehicles="sum(coalesce(array_size(filter(vehicle_type, vehicle -> vehicle != '')), 0))",
            )
        )
    )


def join_latest_weather(
    feed: DataFrame, weather_feed: DataFrame, within_minutes: int = 60
) -> DataFrame:
    """As-of join each current report to its town's latest reading within ``within_minutes`` before the crash, if any."""
    reports = get_latest_reports(feed, "town_id", "weather", "ta_date", "ta_time")
    return asof_join(
        reports.selectExpr(
            "tamainid", "town_id", "weather", f"{CRASH_LOCAL_TIME} AS crash_local"
        ),
        get_latest_readings(weather_feed, "tempout", "outhum", "windspeed", "rain"),
        key="town_id",
        event_time="crash_local",
        reading_time="reading_at",
        within_seconds=60 * within_minutes,
    )
