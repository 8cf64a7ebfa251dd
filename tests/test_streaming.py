"""Tests for micro-batch streams, including restarts that replay the last batch. All input data is synthetic."""

import time

import pytest
from lakesift.datasets import INCIDENTS, WEATHER
from lakesift.queries import streams
from lakesift.queries.inputs import table
from lakesift.queries.statements import duckdb_sql
from lakesift.streaming.conversion import (
    start_conversion_stream,
    start_deduplicated_conversion_stream,
)
from lakesift.streaming.feeds import CrashReportStream, HourlyWeatherStream
from lakesift.streaming.runner import TriggerConfig, WatchedFolder
from tests.awkward_tables import weather_line
from tests.helpers import (
    assert_matches_sql,
    read_csv_records,
    count_discovered_files,
    rows,
    write_tree,
)


def delete_last_commit(state_dir):
    """Delete the last checkpoint commit to simulate a crash between writing a batch's output and committing it."""
    commits_dir = state_dir / "checkpoint/commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_weather_rows_are_written_exactly_once(spark, root, tmp_path):
    output = tmp_path / "output"
    state_dir = tmp_path / "state"

    def run_stream():
        start_conversion_stream(
            spark,
            WEATHER,
            root,
            str(output),
            str(state_dir),
            TriggerConfig(files_per_batch=1),
        ).awaitTermination()

    write_tree(
        root,
        {
            "weather [1]": f"{WEATHER.header}\n{weather_line('a')}\ncut\n",
            "weather-odd": "x,y\n",
        },
    )
    run_stream()
    delete_last_commit(state_dir)
    write_tree(root, {"_weather": f"{WEATHER.header}\n{weather_line('a')}\n"})
    run_stream()

    actual = sorted(
        (record["file_name"], record["rowid"]) for record in read_csv_records(output)
    )
    assert actual == [("_weather", "a"), ("weather [1]", "a")]
    assert rows(spark.read.parquet(str(state_dir / "malformed")), "line", "defect") == [
        ("cut", "too_few_fields")
    ]
    assert rows(spark.read.parquet(str(state_dir / "other_files")), "key") == [
        ("weather-odd",)
    ]


@pytest.mark.parametrize("kind", ["files", "lines"])
def test_glob_characters_in_file_names_do_not_inflate_file_listing(
    spark, tmp_path, kind
):
    names = [f"part {char}{number}" for char in "[]{}*?\\" for number in range(5)]
    names += ["plain", "in/plain, too", "n" * 128, "n" * 129]
    landing_dir = write_tree(tmp_path / "landing", dict.fromkeys(names, "a,b\n"))
    seen_keys = []
    folder = WatchedFolder(
        spark, landing_dir, "", str(tmp_path / "state"), TriggerConfig()
    )
    discovered_before = count_discovered_files(spark)
    stream_df = folder.files().files if kind == "files" else folder.lines("true")
    folder.start(
        stream_df,
        lambda batch_df, _: seen_keys.extend(row.key for row in batch_df.collect()),
    ).awaitTermination()
    assert sorted(seen_keys) == sorted(names)
    assert count_discovered_files(spark) - discovered_before < 10 * len(names)


def test_deduplication_state_survives_restart(spark, root, tmp_path):
    output = tmp_path / "output"
    state_dir = tmp_path / "state"
    write_tree(root, {"incidents-1": '{"tamainid": 1}\n{"tamainid": 1}\n{"tamainid"\n'})
    start_deduplicated_conversion_stream(
        spark, INCIDENTS, root, str(output), str(state_dir)
    ).awaitTermination()
    delete_last_commit(state_dir)
    write_tree(
        root, {"incidents-2": '{"tamainid": 1}\r\n{"tamainid":1}\r\n{"tamainid": 2}'}
    )
    start_deduplicated_conversion_stream(
        spark, INCIDENTS, root, str(output), str(state_dir)
    ).awaitTermination()

    assert sorted(record["tamainid"] for record in read_csv_records(output)) == [
        "1",
        "1",
        "2",
    ]
    assert rows(spark.read.parquet(str(state_dir / "malformed")), "line") == [
        ('{"tamainid"',)
    ]


def test_files_from_other_datasets_do_not_trigger_batches(spark, root, tmp_path):
    output = tmp_path / "output"
    state_dir = tmp_path / "state"
    unrelated_files = dict.fromkeys(
        ["weather-1", "weather-2", "weather [3]", "_weather", "INCIDENTS"],
        '{"tamainid": 9}\n',
    )
    write_tree(
        root,
        unrelated_files
        | {
            "road-incidents-1": '{"tamainid": 1}\n',
            "incident [2]": '{"tamainid": 2}\n',
        },
    )
    start_deduplicated_conversion_stream(
        spark,
        INCIDENTS,
        root,
        str(output),
        str(state_dir),
        TriggerConfig(files_per_batch=1),
    ).awaitTermination()
    assert sorted(record["tamainid"] for record in read_csv_records(output)) == [
        "1",
        "2",
    ]
    assert [
        path.name for path in (state_dir / "checkpoint/commits").glob("[0-9]*")
    ] == ["0"]


def test_running_stream_ingests_files_as_they_arrive(spark, root, tmp_path):
    output = tmp_path / "output"
    state_dir = tmp_path / "state"
    conf_before = spark.conf.getAll
    trigger = TriggerConfig(interval="1 second", rescan_seconds=1)
    stream = start_deduplicated_conversion_stream(
        spark, INCIDENTS, root, str(output), str(state_dir), trigger
    )
    try:
        assert stream.id in [active.id for active in spark.streams.active]
        for number in (1, 2):
            write_tree(
                tmp_path, {"upload": f'{{"tamainid": 1}}\n{{"tamainid": {number}}}\n'}
            )
            (tmp_path / "upload").rename(root / f"incidents-{number}")
            # Wait twice: the first call may return after a directory listing that began before the file arrived.
            stream.processAllAvailable()
            stream.processAllAvailable()
            assert len(read_csv_records(output)) == number

        write_tree(tmp_path, {"upload": '{"tamainid": 3}\n'})
        (tmp_path / "upload").rename(root / "_incidents")
        deadline = time.monotonic() + 120
        while len(read_csv_records(output)) < 3 and time.monotonic() < deadline:
            stream.processAllAvailable()
        assert len(read_csv_records(output)) == 3
    finally:
        stream.stop()
    assert spark.conf.getAll == conf_before


@pytest.fixture
def shuffled_batches():
    """Return (name, filter) batches that send later versions first, repeat rows across batches and replay one batch."""
    return [
        ("a", "record_id % 2 = 0"),
        ("a", "record_id % 2 = 0"),
        ("b", "record_id % 2 = 1 OR record_id > 5"),
    ]


def test_upsert_handles_out_of_order_updates(
    spark, awkward_tables, shuffled_batches, tmp_path
):
    feed_df = table(spark, awkward_tables, "crash_incidents")
    stream = CrashReportStream(spark, tmp_path, buckets=3)
    for name, condition in shuffled_batches:
        stream.upsert(feed_df.where(condition), name)
    assert_matches_sql(
        stream.reports.read().collect(),
        duckdb_sql(streams.stream_upsert_incidents),
        awkward_tables,
    )
    assert rows(spark.read.parquet(stream.set_aside), "record_id") == [(7,)]


def test_late_readings_are_counted_and_copied_once(
    spark, awkward_tables, shuffled_batches, tmp_path
):
    feed_df = table(spark, awkward_tables, "weather_readings")
    stream = HourlyWeatherStream(spark, tmp_path)
    for name, condition in shuffled_batches:
        stream.update(feed_df.where(condition), name)
    assert_matches_sql(
        stream.hours.read().collect(),
        duckdb_sql(streams.stream_weather_hourly),
        awkward_tables,
    )
    assert rows(spark.read.parquet(stream.late_records), "record_id") == [(7,), (8,)]
