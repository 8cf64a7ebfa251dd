"""Strict parsing of the date and time strings in the feeds.

All results are time-zone-naive. Nothing is converted through a zoned timestamp, so the session time zone and
its daylight saving gaps never change a value. Strings in any other format parse to null.
"""

from lakesift.functions.sql import literal, matches

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATETIME_PATTERN = _DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}"
_OFFSET_PATTERN = r"[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00)"
_TWELVE_HOUR_TIME_PATTERN = r"^(0?[1-9]|1[0-2]):([0-5][0-9])(?::([0-5][0-9]))? [AP]M\z"


def _full_match(text: str, pattern: str) -> str:
    return matches(text, rf"^{pattern}\z")


def parse_date(text: str) -> str:
    """Parse a ``yyyy-MM-dd`` string as a date."""
    return f"IF({_full_match(text, _DATE_PATTERN)}, try_cast({text} AS date), NULL)"


def parse_local_timestamp(text: str) -> str:
    """Parse a ``yyyy-MM-ddTHH:mm:ss`` string as a ``timestamp_ntz``."""
    return f"IF({_full_match(text, _DATETIME_PATTERN)}, try_cast({text} AS timestamp_ntz), NULL)"


def parse_utc_timestamp(text: str) -> str:
    """Parse ``yyyy-MM-ddTHH:mm:ss+HH:mm`` and convert it to UTC. The offset must be at most 18 hours."""
    offset_minutes = f"(int(substr({text}, 21, 2)) * 60 + int(substr({text}, 24, 2)))"
    offset = f"make_dt_interval(0, 0, IF(substr({text}, 20, 1) = '-', -1, 1) * {offset_minutes})"
    local_timestamp = f"try_cast(substr({text}, 1, 19) AS timestamp_ntz)"
    return f"IF({_full_match(text, _DATETIME_PATTERN + _OFFSET_PATTERN)}, {local_timestamp} - {offset}, NULL)"


def parse_date_and_time(date_text: str, time_text: str) -> str:
    """Combine a ``yyyy-MM-dd`` date and an ``h:mm AM`` or ``h:mm:ss PM`` time into a timestamp; 12 AM is midnight."""
    hour, minute, second = (
        f"int(concat('0', regexp_extract({time_text}, {literal(_TWELVE_HOUR_TIME_PATTERN)}, {group})))"
        for group in (1, 2, 3)
    )
    since_midnight = f"make_dt_interval(0, {hour} % 12 + IF(endswith({time_text}, 'PM'), 12, 0), {minute}, {second})"
    midnight = f"CAST({parse_date(date_text)} AS timestamp_ntz)"
    return f"IF({matches(time_text, _TWELVE_HOUR_TIME_PATTERN)}, {midnight} + {since_midnight}, NULL)"


def format_twelve_hour(timestamp: str) -> str:
    """Format a timestamp as ``MM/dd/yyyy hh:mm:ss AM``."""
    return (
        f"format_string('%02d/%02d/%04d %02d:%02d:%02d %s', month({timestamp}), day({timestamp}), year({timestamp}), "
        f"(hour({timestamp}) + 11) % 12 + 1, minute({timestamp}), second({timestamp}), IF(hour({timestamp}) < 12, 'AM', 'PM'))"
    )


def timestamp_to_seconds(timestamp: str) -> str:
    """Convert a timestamp to whole seconds since 0001-01-01, for arithmetic and bucketing."""
    return (
        f"(({timestamp} - TIMESTAMP_NTZ '0001-01-01 00:00:00') DIV INTERVAL 1 SECOND)"
    )


def truncate_to_hour(timestamp: str) -> str:
    return f"(CAST(date({timestamp}) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp})))"
