"""Test the point-in-time URL list join against a log replay for each capture. All hosts and lists are synthetic."""

import datetime
import random

import pytest

from lakesift.llm.url_lists import flag_blocked_captures, build_validity_intervals
from tests.helpers import sort_rows, rows, settings
from tests.llm.corpora import NO_COALESCE_CONF, make_documents_df

LOG_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp_ntz, expires_at timestamp_ntz"
CAPTURES_SCHEMA = "page_id int, url string, fetched_at timestamp_ntz"
ACTION_PRECEDENCE = ["remove", "allow", "block"]


def timestamp_for_day(number):
    return datetime.datetime(2024, 3, 1, 2, 30) + datetime.timedelta(days=number)


def replay_log(log, host, path, fetched_at):
    """Return whether the URL is blocked at `fetched_at` and the number of active entries that match it."""
    latest_by_key = {}
    sorted_log = sorted(
        log,
        key=lambda entry: (
            entry[3],
            ACTION_PRECEDENCE.index(entry[2]),
            entry[4] or datetime.datetime.max,
        ),
    )
    for list_name, pattern, action, effective_at, expires_at in sorted_log:
        domain, *path_segments = pattern.split("/")
        if (
            effective_at <= fetched_at
            and f".{host}".endswith(f".{domain}")
            and path.split("/")[1 : len(path_segments) + 1] == path_segments
        ):
            is_active = action != "remove" and (
                expires_at is None or fetched_at < expires_at
            )
            latest_by_key[list_name, pattern] = (
                (domain.count("."), len(path_segments), action == "block")
                if is_active
                else None
            )
    active_entries = list(filter(None, latest_by_key.values()))
    return bool(active_entries) and max(active_entries)[2], len(active_entries)


def test_blocked_flags_match_log_replay(spark):
    rng = random.Random(14)
    hosts = ["a.test", "www.a.test", "xa.test", "b.test"]
    paths = ["", "/en", "/en/1", "/enx"]
    offsets = [rng.choice([1, -1]) * 10 ** rng.uniform(-2, 9.5) for _ in range(90)]
    timestamps = [
        timestamp_for_day(9) + datetime.timedelta(seconds=seconds)
        for seconds in offsets
    ]
    log = [
        (
            rng.choice(["spam", "malware", None]),
            rng.choice(["a.test", rng.choice(hosts) + rng.choice(paths)]),
            rng.choice(ACTION_PRECEDENCE),
            rng.choice(timestamps),
            rng.choice([None, None, rng.choice(timestamps)]),
        )
        for _ in range(400)
    ]
    fetches = [
        (rng.choice(hosts), rng.choice(paths), rng.choice(timestamps))
        for _ in range(500)
    ]
    captures = [
        (page_id, f"https://{host}{path}?q=1", fetched_at)
        for page_id, (host, path, fetched_at) in enumerate(fetches)
    ]
    with settings(spark, NO_COALESCE_CONF):
        intervals_df = build_validity_intervals(
            make_documents_df(spark, log * 2, LOG_SCHEMA)
        )
        flagged_df = flag_blocked_captures(
            make_documents_df(spark, captures, CAPTURES_SCHEMA), intervals_df
        )
    expected = [
        (page_id, *replay_log(log, *fetch)) for page_id, fetch in enumerate(fetches)
    ]
    assert rows(flagged_df, "page_id", "blocked", "active_entries") == sort_rows(
        expected
    )


def test_builds_validity_intervals_from_log(spark):
    log = [
        ("spam", "HTTP://*.A.test./en/", "Block", timestamp_for_day(1), None),
        ("spam", "a.test/en", "remove", timestamp_for_day(3), None),
        ("spam", "a.test/en", "block", timestamp_for_day(5), timestamp_for_day(6)),
        ("spam", "a.test/en", "allow", timestamp_for_day(7), None),
        ("spam", None, "block", timestamp_for_day(1), None),
        ("spam", "/en", "block", timestamp_for_day(1), None),
        ("spam", "a.test", None, timestamp_for_day(1), None),
        ("spam", "a.test", "block", None, None),
    ]
    expected = [
        (True, timestamp_for_day(1), timestamp_for_day(3)),
        (True, timestamp_for_day(5), timestamp_for_day(6)),
        (False, timestamp_for_day(7), None),
    ]
    intervals_df = build_validity_intervals(make_documents_df(spark, log, LOG_SCHEMA))
    assert rows(intervals_df) == sort_rows(
        ("spam", "a.test/en", *row) for row in expected
    )


@pytest.mark.parametrize("time_type", ["timestamp_ntz", "timestamp"])
def test_preserves_rows_and_columns_of_edge_case_captures(spark, time_type):
    cases = [
        ("HTTPS://user:pw@WWW.A.TEST.:8080//x#top", timestamp_for_day(2), True),
        ("a.test", timestamp_for_day(1), True),
        (
            "http://" + "x." * 50_000 + "a.test/" + "y/" * 50_000,
            timestamp_for_day(2),
            True,
        ),
        ("http://a.test@b.test/a.test", timestamp_for_day(2), False),
        ("http://[::1]/", timestamp_for_day(2), False),
        ("http://a.test", None, False),
        ("", timestamp_for_day(2), False),
        (None, timestamp_for_day(2), False),
    ] * 2
    captures_df = make_documents_df(
        spark, [(None, *case) for case in cases], f"{CAPTURES_SCHEMA}, expected boolean"
    )
    conflicting_columns = ("1 AS visit", "2 AS Pattern")
    captures_df = captures_df.selectExpr(
        "* EXCEPT (fetched_at)",
        f"CAST(fetched_at AS {time_type})",
        *conflicting_columns,
    )
    log_df = make_documents_df(
        spark, [("spam", "a.test", "block", timestamp_for_day(1), None)], LOG_SCHEMA
    ).drop("expires_at")
    flagged_df = flag_blocked_captures(captures_df, build_validity_intervals(log_df))
    actual = rows(
        flagged_df, "blocked = expected", "blocked = (pattern <=> 'a.test')", "visit"
    )
    assert actual == [(True, True, 1)] * len(cases)


def test_empty_log_and_empty_captures(spark):
    intervals_df = build_validity_intervals(make_documents_df(spark, [], LOG_SCHEMA))
    assert rows(
        flag_blocked_captures(
            make_documents_df(
                spark, [(1, "a.test", timestamp_for_day(1))], CAPTURES_SCHEMA
            ),
            intervals_df,
        ),
        "blocked",
    ) == [(False,)]
    assert flag_blocked_captures(
        make_documents_df(spark, [], CAPTURES_SCHEMA), intervals_df
    ).isEmpty()
