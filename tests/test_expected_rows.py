"""Tests of reports on the edge-case tables. Expected rows were computed by hand, independently of the SQL statements."""

import datetime

from lakesift.queries import deliveries, discovery, feeds
from tests.helpers import assert_same_rows, sort_rows, rows


def parse_timestamp(text):
    return datetime.datetime.fromisoformat(text)


def test_weather_gaps(spark, awkward_tables):
    # 30 December to 23:45 on 9 March spans 70 days plus 95 15-minute intervals. One extra second also counts as a gap.
    assert rows(feeds.weather_gaps(spark, awkward_tables)) == sort_rows(
        [
            (
                1,
                parse_timestamp("2023-12-30 00:00"),
                parse_timestamp("2024-03-09 23:45"),
                15,
                70 * 96 + 94,
            ),
            (
                1,
                parse_timestamp("2024-03-10 00:00"),
                parse_timestamp("2024-03-10 02:30"),
                15,
                9,
            ),
            (
                1,
                parse_timestamp("2024-03-10 02:30"),
                parse_timestamp("2024-03-10 02:45:01"),
                15,
                1,
            ),
        ]
    )


def test_weather_daily_summary(spark, awkward_tables):
    null_metrics = (None,) * 6
    assert rows(feeds.weather_daily_summary(spark, awkward_tables)) == sort_rows(
        [
            (1, datetime.date(2023, 12, 29), 1, *null_metrics),
            (1, datetime.date(2023, 12, 30), 1, 9.0, 9.0, 9.0, None, None, None),
            (1, datetime.date(2024, 3, 9), 1, None, None, None, None, 2, None),
            (1, datetime.date(2024, 3, 10), 3, 1.0, 1.0, 1.0, 0.5, None, "E"),
            (2, datetime.date(2023, 3, 12), 1, 7.0, 7.0, 7.0, None, None, None),
        ]
    )


def test_incident_monthly_summary(spark, awkward_tables):
    assert rows(feeds.incident_monthly_summary(spark, awkward_tables)) == [
        (1, "2024-03", "UNKNOWN", 4, 0, 0, 0, 1),
        (1, "unknown", "UNKNOWN", 2, 0, 0, 0, 0),
    ]


def test_incidents_with_weather(spark, awkward_tables):
    null_reading = (None,) * 5
    expected = [
        (
            1,
            1,
            None,
            parse_timestamp("2024-03-10 02:30"),
            parse_timestamp("2024-03-10 02:30"),
            None,
            None,
            None,
            -1.0,
        ),
        (
            2,
            1,
            "",
            parse_timestamp("2024-03-10 01:00"),
            parse_timestamp("2024-03-10 00:00"),
            1.0,
            101,
            None,
            0.5,
        ),
        (3, 1, None, parse_timestamp("2024-03-10 01:00:01"), *null_reading),
        (4, None, None, None, *null_reading),
        *((tamainid, 1, None, None, *null_reading) for tamainid in (5, 6, 7)),
    ]
    assert_same_rows(
        feeds.incidents_with_weather(spark, awkward_tables).collect(), expected
    )


def test_incident_field_agreement(spark, awkward_tables):
    assert rows(feeds.incident_field_agreement(spark, awkward_tables)) == [
        (1, "injuries", 1),
        (2, "calendar", 1),
        (3, "injuries", 2),
        (5, "vehicles", 3),
        (6, "vehicles", 4),
        (8, "point", 5),
        (9, "fatalities", 6),
    ]


def test_detect_delimiter(spark, awkward_tables):
    delimiters_df = discovery.detect_delimiter(spark, awkward_tables).where(
        "contains(object_key, '/separators/')"
    )
    assert rows(
        delimiters_df, "substring_index(object_key, '/', -1)", "* EXCEPT (object_key)"
    ) == [
        ("broken", None, None, 1, None),
        ("nameless", "pipe", 3, 1, 1),
        ("pipe", "pipe", 2, 0, 0),
        ("semicolon", "semicolon", 3, 2, 1),
        ("tab", None, None, 3, None),
        ("typed", "semicolon", 3, 2, 2),
    ]


def test_duplicate_files(spark, awkward_tables):
    original = "weather {a,b} [1] 50%25+é^*?.json"
    expected = [
        (original, original, True, 2, 3),
        ("weather-copy", original, False, 2, 3),
    ]
    assert rows(deliveries.duplicate_files(spark, awkward_tables)) == expected


def test_cast_loss_audit(spark, awkward_tables):
    counts_by_column = {
        tuple(row[:2]): tuple(row[2:])
        for row in deliveries.cast_loss_audit(spark, awkward_tables).collect()
    }
    # The weather files contain 417 well-formed records and the incident files contain 16.
    assert {
        (dataset, sum(counts[:5])) for (dataset, _), counts in counts_by_column.items()
    } == {
        ("weather", 417),
        ("incidents", 16),
    }
    assert len(counts_by_column) == 26 + 11
    assert counts_by_column["weather", "arcint"] == (1, 414, 2, 0, 0, 1)
    assert counts_by_column["weather", "rain"] == (2, 412, 0, 2, 1, 1)
    assert counts_by_column["incidents", "tamainid"] == (3, 11, 2, 0, 0, 2)
    assert counts_by_column["incidents", "geo_location_lat"] == (14, 2, 0, 0, 0, 0)
