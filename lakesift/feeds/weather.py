"""Validation, gap detection and aggregation for the weather feed.

Feed rows have ``record_id``, ``town_id`` and ``received_at`` before the station's columns. Rows with the same
``record_id`` are duplicates, and a later record for the same town and time is a correction.
"""

from pyspark.sql import DataFrame

from lakesift.functions.sql import literals, aliased_columns, names_where, with_computed
from lakesift.functions.times import (
    timestamp_to_seconds,
    parse_local_timestamp,
    format_twelve_hour,
)
from lakesift.operators.versions import (
    DELIVERY_ORDER,
    deduplicate_records,
    latest_per_key,
)
from lakesift.storage.parquet import write_and_read_parquet

# The sixteen compass points in clockwise order, and the station's sentinel value for calm wind.
COMPASS_POINTS = (
    "N",
    "NNE",
    "NE",
    "ENE",
    "E",
    "ESE",
    "SE",
    "SSE",
    "S",
    "SSW",
    "SW",
    "WSW",
    "W",
    "WNW",
    "NW",
    "NNW",
)
NO_DIRECTION = "---"
DEFAULT_INTERVAL_MINUTES = 15

READING_KEY = ("town_id", "reading_at")
HAS_READING_KEY = "town_id IS NOT NULL AND reading_at IS NOT NULL"
VALID_TEMPERATURE = "IF(tempout BETWEEN -80 AND 140, tempout, NULL)"
VALID_RAIN = "IF(rain >= 0 AND rain < double('Infinity'), rain, NULL)"

_HAS_VALID_INTERVAL = "arcint BETWEEN 1 AND 1440"

# Each predicate is true when its rule is violated. Spark orders NaN above all numbers, hence the isnan checks.
VALIDATION_RULES = {
    "bad_time": "reading_at IS NULL",
    "time_mismatch": f"reading_at IS NOT NULL AND datetime != {format_twelve_hour('reading_at')}",
    "temperature_order": "(tempout < lowtemp AND NOT isnan(lowtemp)) OR (tempout > hitemp AND NOT isnan(tempout))",
    "humidity_range": "outhum NOT BETWEEN 0 AND 100 OR inhum NOT BETWEEN 0 AND 100",
    "negative_rain": "rain < 0",
    "wind_order": "windspeed > hispeed",
    "bad_direction": f"winddir NOT IN ({literals([NO_DIRECTION, *COMPASS_POINTS])})",
    "bad_interval": f"NOT {_HAS_VALID_INTERVAL}",
}


def with_reading_time(feed: DataFrame) -> DataFrame:
    """Add ``reading_at``: the local timestamp parsed from ``rowid``, or null if it is invalid."""
    return with_computed(feed, reading_at=parse_local_timestamp("rowid"))


def get_latest_readings(feed: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each reading per town and timestamp, selecting the given columns."""
    readings = (
        with_reading_time(feed)
        .where(HAS_READING_KEY)
        .select(*READING_KEY, *DELIVERY_ORDER, *columns)
    )
    return latest_per_key(readings, READING_KEY).select(*READING_KEY, *columns)


def validate_readings(feed: DataFrame, output: str) -> DataFrame:
    """Partition deduplicated records into ``verdict=clean`` and ``verdict=quarantine`` under the new folder ``output``.

    Both partitions are written in one pass. Returns the quarantined rows with their ``broken_rules``.
    """
    validated = with_computed(
        with_reading_time(deduplicate_records(feed)),
        broken_rules=names_where(VALIDATION_RULES),
    ).selectExpr(
        *feed.columns,
        "broken_rules",
        "IF(array_size(broken_rules) = 0, 'clean', 'quarantine') AS verdict",
    )
    return (
        write_and_read_parquet(validated, output, "verdict")
        .where("verdict = 'quarantine'")
        .drop("verdict")
    )


def find_gaps(feed: DataFrame) -> DataFrame:
    """Find consecutive readings of a town that are further apart than the later reading's interval.

    Readings are sorted within each day, which has at most one per second. Only each day's first and last reading
    are compared across days, so no task sorts a town's full history.
    """
    interval_minutes = (
        f"int(IF({_HAS_VALID_INTERVAL}, arcint, {DEFAULT_INTERVAL_MINUTES}))"
    )

    def build_gap_struct(previous_time: str, reading: str) -> str:
        seconds = f"{timestamp_to_seconds(f'{reading}.at')} - {timestamp_to_seconds(previous_time)}"
        return f"""named_struct(
            'last_before', {previous_time}, 'first_after', {reading}.at, 'step_minutes', {reading}.step,
            'missing_readings', ({seconds} - 1) DIV (60 * {reading}.step))"""

    intraday_pairs = f"transform(readings, (reading, place) -> {build_gap_struct('get(readings, place - 1).at', 'reading')})"
    return (
        get_latest_readings(feed, "arcint")
        .groupBy("town_id", *aliased_columns(day="date(reading_at)"))
        .agg(
            *aliased_columns(
                readings=f"sort_array(collect_list(named_struct('at', reading_at, 'step', {interval_minutes})))"
            )
        )
        .selectExpr(
            "town_id",
            "day",
            "readings[0] AS opening",
            "element_at(readings, -1).at AS closed_at",
            f"filter({intraday_pairs}, pair -> pair.missing_readings > 0) AS inner_gaps",
        )
        .selectExpr(
            "*",
            "lag(closed_at) OVER (PARTITION BY town_id ORDER BY day) AS previous_at",
        )
        .selectExpr(
            "town_id",
            f"inline(array_append(inner_gaps, {build_gap_struct('previous_at', 'opening')}))",
        )
        .where("missing_readings > 0")
    )


def daily_summary(feed: DataFrame) -> DataFrame:
    """Aggregate temperature, rain and wind by town and day from the current readings, ignoring invalid values."""
    direction = "upper(trim(winddir))"
    return (
        get_latest_readings(feed, "tempout", "rain", "hispeed", "winddir")
        .selectExpr(
            "*",
            f"IF({direction} IN ({literals(COMPASS_POINTS)}), {direction}, NULL) AS direction",
        )
        .groupBy("town_id", *aliased_columns(reading_day="date(reading_at)"))
        .agg(
            *aliased_columns(
                readings="count(*)",
                min_temp=f"min({VALID_TEMPERATURE})",
                max_temp=f"max({VALID_TEMPERATURE})",
                mean_temp=f"avg({VALID_TEMPERATURE})",
                total_rain=f"sum({VALID_RAIN})",
                max_gust="max(hispeed)",
                main_direction="mode(direction, true)",
            )
        )
    )
