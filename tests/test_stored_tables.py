"""Tests for merging into stored tables: idempotency, batch order, interruptions and side outputs."""

from pathlib import Path

import pytest

from lakesift.feeds import incidents, weather
from lakesift.feeds.report_table import ReportTable
from lakesift.feeds.weather_table import WeatherTable
from lakesift.queries.inputs import table
from lakesift.sources.folder import open_folder
from lakesift.streaming.feeds import CrashReportStream, HourlyWeatherStream
from tests.helpers import assert_same_rows, rows, write_tree


def test_small_batch_writes_no_more_rows_than_it_contains(
    spark, sample_tables, tmp_path
):
    for feed_name, process_batch, folder in (
        (
            "crash_incidents",
            CrashReportStream(spark, tmp_path / "crashes").upsert,
            "crashes/reports",
        ),
        (
            "weather_readings",
            HourlyWeatherStream(spark, tmp_path / "weather").update,
            "weather/hours",
        ),
    ):
        feed_df = table(spark, sample_tables, feed_name)
        batch_df = feed_df.where("pmod(xxhash64(record_id), 100) = 0")
        process_batch(feed_df, "all")
        process_batch(batch_df, "some")
        update_paths = sorted(tmp_path.glob(f"{folder}/data/*"))
        initial_count, incremental_count = (
            spark.read.parquet(str(path)).count() for path in update_paths
        )
        assert 0 < incremental_count <= batch_df.count() < initial_count / 10


def test_weather_loads_are_idempotent_and_order_independent(
    spark, awkward_tables, tmp_path
):
    feed_df = table(spark, awkward_tables, "weather_readings")
    full_table = WeatherTable(spark, tmp_path / "once")
    incremental_table = WeatherTable(spark, tmp_path / "parts")
    full_table.load(feed_df, "all")
    for remainder in (0, 1, 0):
        incremental_table.load(
            feed_df.where(f"record_id % 2 = {remainder}"), f"part-{remainder}"
        )

    expected_df = full_table.readings.read()
    assert_same_rows(
        incremental_table.readings.read().select(*expected_df.columns).collect(),
        expected_df.collect(),
    )
    assert set(feed_df.columns) <= set(expected_df.columns)
    assert rows(spark.read.parquet(incremental_table.quarantine), "record_id") == [
        (10,),
        (20,),
        (21,),
        (22,),
        (23,),
        (24,),
    ]


def test_report_merge_is_idempotent(spark, awkward_tables, root, tmp_path):
    report_table = ReportTable(spark, tmp_path / "reports")
    report_table.start_from(table(spark, awkward_tables, "crash_incidents"))
    # Synthetic records: an update, a stale update, two versions of a new report, a missing id and a truncated line.
    lines = [
        '{"tamainid": 1}',
        '{"tamainid": 3}',
        '{"tamainid": 8}',
        '{"tamainid": 8, "zone": "last"}',
        "{}",
        "{",
    ]
    files = open_folder(spark, write_tree(root, {"a": "\n".join(lines)})).with_columns(
        at="TIMESTAMP_NTZ '2024-06-01'"
    )

    report_table.merge(files, "at", "june")
    merged_df = report_table.reports.read()
    report_table.merge(files, "at", "june")

    delivered_df = merged_df.where("tamainid IN (1, 3, 8)").select(
        "tamainid", "action", "zone"
    )
    assert rows(delivered_df) == [
        (1, "updated", None),
        (3, "kept", None),
        (8, "inserted", "last"),
    ]
    assert_same_rows(
        report_table.reports.read().select(*merged_df.columns).collect(),
        merged_df.collect(),
    )
    assert rows(spark.read.parquet(report_table.set_aside), "reason", "line") == [
        ("no_id", "{}"),
        ("not_json_object", "{"),
    ]


def test_every_weather_record_is_either_clean_or_quarantined(
    spark, sample_tables, tmp_path
):
    feed_df = table(spark, sample_tables, "weather_readings")
    output = str(tmp_path / "checked")
    quarantined_df = weather.validate_readings(feed_df, output).select("record_id")
    clean_df = spark.read.parquet(f"{output}/verdict=clean").select("record_id")
    assert rows(clean_df.union(quarantined_df)) == rows(
        feed_df.select("record_id").distinct()
    )


def test_parent_and_child_tables_are_flat(spark, awkward_tables, tmp_path):
    output = str(tmp_path / "flat")
    incidents.write_normalized_tables(
        table(spark, awkward_tables, "crash_incidents"), output
    )
    parent_df = spark.read.parquet(f"{output}/reports")
    assert parent_df.count() == 10
    assert "geo_location_lat" in parent_df.columns and not any(
        "<" in data_type for _, data_type in parent_df.dtypes
    )
    assert (Path(output) / "lists/list_name=vehicle_type").is_dir()
