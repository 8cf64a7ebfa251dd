"""Tests for approximate results: estimates are compared with exact values, and models are evaluated on held-out rows."""

import bisect
import io
import math
import random
import statistics

import pytest

from lakesift.discovery.estimates import estimate_table_sizes
from lakesift.discovery.profiles import approximate_profile
from lakesift.discovery.renames import suggest_renames
from lakesift.learning.file_router import FileRouter, tokenize_files
from lakesift.learning.humidity import impute_humidity
from lakesift.learning.injury_risk import train_risk_model
from lakesift.queries import discovery, learning, mapping
from lakesift.queries.inputs import table
from lakesift.queries.statements import duckdb_sql
from lakesift.sources import fetch
from lakesift.sources.folder import open_folder
from tests.helpers import assert_same_rows, connect_duckdb, rows, write_tree


def make_csv_text(header, records):
    return (
        "\n".join([header, *(",".join(map(str, record)) for record in records)]) + "\n"
    )


def test_window_sampling_estimates_files_with_variable_line_lengths(spark, root):
    rng = random.Random(1)
    tables = {
        "growing": [(i, "é" * (i // 400)) for i in range(40_000)],
        "ragged": [(i, "x" * int(rng.expovariate(1 / 60))) for i in range(40_000)],
        "tiny": [(1, "x" * 5000)],
    }
    files = {
        f"{name}/a": make_csv_text("n,text", records)
        for name, records in tables.items()
    } | {"bare/a": "n,text\n\n"}
    estimates_df = estimate_table_sizes(
        open_folder(spark, write_tree(root, files)), window_bytes=1024
    )
    estimates = {row.folder: row for row in estimates_df.collect()}

    assert (
        estimates["bare"].estimated_records,
        estimates["bare"].estimated_record_size,
    ) == (0, None)
    for name, records in tables.items():
        mean_size = statistics.mean(
            len(f"{number},{text}".encode()) for number, text in records
        )
        assert estimates[name].size_bytes == len(files[f"{name}/a"].encode())
        assert estimates[name].estimated_records == pytest.approx(len(records), rel=0.1)
        assert estimates[name].estimated_record_size == pytest.approx(
            mean_size, rel=0.1
        )


def test_size_estimation_opens_file_once_and_reads_small_fraction(
    spark, root, monkeypatch
):
    text = make_csv_text("n,text", [(i, "x" * 90) for i in range(40_000)])
    files = open_folder(spark, write_tree(root, {"a": text}))
    open_count = spark.sparkContext.accumulator(0)
    bytes_read = spark.sparkContext.accumulator(0)

    class CountedFile(io.FileIO):
        def readinto(self, buffer):
            bytes_read.add(count := super().readinto(buffer))
            return count

    def counting_open(_, root_path, key, buffer_bytes):
        open_count.add(1)
        return io.BufferedReader(CountedFile(f"{root_path}/{key}"), buffer_bytes)

    monkeypatch.setattr(fetch, "_open", counting_open)
    assert rows(estimate_table_sizes(files), "estimated_records") == [
        (pytest.approx(40_000, rel=0.02),)
    ]
    assert open_count.value == 1 and 0 < bytes_read.value < len(text) / 10


def test_estimates_of_small_files_are_exact(spark, awkward_tables):
    exact_sql = f"SELECT folder, header, record_count, avg_record_size FROM ({duckdb_sql(discovery.table_statistics)})"
    estimates_df = discovery.estimate_record_counts(spark, awkward_tables).drop(
        "file_count", "size_bytes"
    )
    assert_same_rows(
        estimates_df.collect(), connect_duckdb(awkward_tables).sql(exact_sql).fetchall()
    )


def test_approximate_profile_stays_within_error_bounds(spark, root):
    rng = random.Random(2)
    records = [
        (round(rng.lognormvariate(0, 2), 3), i % 3 or "---", "") for i in range(60_000)
    ]
    files = open_folder(
        spark,
        write_tree(root, {"a": make_csv_text("skewed,few,empty", records)}),
        block_bytes=50_000,
    )
    skewed, low_cardinality, empty = sorted(
        approximate_profile(files).collect(), key=lambda row: row.column_no
    )

    values = sorted(record[0] for record in records)
    assert skewed.approx_distinct == pytest.approx(len(set(values)), rel=0.05)
    for quantile, estimate in (
        (0.05, skewed.p05),
        (0.5, skewed.p50),
        (0.95, skewed.p95),
    ):
        assert estimate in values
        assert bisect.bisect_left(values, estimate) / len(values) <= quantile + 0.01
        assert bisect.bisect_right(values, estimate) / len(values) >= quantile - 0.01
    assert (
        low_cardinality.filled,
        low_cardinality.number_count,
        low_cardinality.approx_distinct,
    ) == (60_000, 40_000, 3)
    assert (empty.filled, empty.approx_distinct, empty.p50) == (0, 0, None)


def test_detects_column_renames_by_name_or_by_values_and_position(spark, root):
    rng = random.Random(3)

    def random_speed():
        return round(rng.uniform(20, 90), 1)

    old_records = [
        (rng.randrange(9000, 9999), rng.randrange(9), random_speed(), "OK")
        for _ in range(50)
    ]
    new_records = [
        (random_speed(), rng.randrange(9), rng.randrange(9000, 9999), "2024-01-01")
        for _ in range(50)
    ]
    files = {
        "traffic/1": make_csv_text("CounterID,Lorries,MeanSpeed,Status", old_records),
        "traffic/2": make_csv_text("9001,3,44.5,OK", old_records),
        "traffic/3": make_csv_text("Avg Speed,Heavy,Counter_No,Checked", new_records),
        "elsewhere/1": make_csv_text("Counter,Trucks", []),
    }
    renames_df = suggest_renames(open_folder(spark, write_tree(root, files)), "key")
    expected = [
        ("counterid", "counter_no"),
        ("lorries", "heavy"),
        ("meanspeed", "avg speed"),
    ]
    assert rows(renames_df, "old_column", "new_column") == expected


def test_column_renames_list_affected_mapping_entries(spark, sample_tables):
    renames_df = mapping.match_renamed_columns(spark, sample_tables)
    assert rows(renames_df, "old_column", "new_column", "entries_to_repair") == [
        ("counterid", "counter_no", ["traffic_export:1", "traffic_export:2"]),
        ("lorries", "heavy", ["traffic_export:5"]),
        ("meanspeed", "avgspeed", ["traffic_export:6"]),
    ]


def test_router_classifies_by_content_despite_mislabeled_files(spark, root, tmp_path):
    weather_template = "RowID,TempOut\n2024-01-01T00:00:00,{}\n"
    incident_template = '{{"tamainid": {}, "weather": "FOG"}}\n'
    files = {f"weather/{i}": weather_template.format(i) for i in range(12)}
    files |= {f"incidents/{i}": incident_template.format(i) for i in range(12)}
    files |= {
        "weather/misnamed": incident_template.format(0),
        "new/a": weather_template.format(99),
        "new/b": incident_template.format(99),
    }
    tokens_df = tokenize_files(
        open_folder(spark, write_tree(root, files | {"new/blank": " \n"})), "folder"
    )

    model_path = str(tmp_path / "model")
    FileRouter.fit(
        tokens_df.where("folder != 'new'").withColumnRenamed(
            "folder", "routed_dataset"
        ),
        model_path,
    )
    suggestions_df = FileRouter.load(model_path).suggest(
        tokens_df.where("folder = 'new'")
    )
    assert rows(
        suggestions_df, "key", "predicted_dataset", "confidence BETWEEN 0.7 AND 1"
    ) == [
        ("new/a", "weather", True),
        ("new/b", "incidents", True),
    ]


def test_router_matches_name_based_routing_on_test_split(spark, sample_tables):
    test_rows = (
        learning.learn_file_router(spark, sample_tables)
        .where("split = 'test'")
        .collect()
    )
    assert (
        statistics.mean(
            row.predicted_dataset == row.routed_dataset for row in test_rows
        )
        >= 0.9
    )


def test_humidity_imputation_beats_mean_baseline_without_leakage(
    spark, sample_tables, tmp_path
):
    weather_df = table(spark, sample_tables, "weather_readings")
    result = impute_humidity(weather_df, str(tmp_path / "filled"))
    readings = result.readings.select(
        "split", "observed", "predicted", "humidity", "is_filled"
    ).collect()
    train_mean = statistics.mean(
        row.observed for row in readings if row.split == "train"
    )
    test_rows = [row for row in readings if row.split == "test"]

    def compute_rmse(predict):
        return math.sqrt(
            statistics.mean((predict(row) - row.observed) ** 2 for row in test_rows)
        )

    assert result.test_error == pytest.approx(compute_rmse(lambda row: row.predicted))
    assert result.test_error <= 0.6 * compute_rmse(lambda row: train_mean)
    assert all(
        row.humidity == (row.predicted if row.is_filled else row.observed)
        for row in readings
    )

    leakage_columns = ("dewpt", "heatindex", "thwindex")
    masked_df = weather_df.drop(*leakage_columns).selectExpr(
        "* EXCEPT (outhum)", "IF(record_id % 5 = 0, NULL, outhum) AS outhum"
    )
    masked_result = impute_humidity(masked_df, str(tmp_path / "blinded"))
    assert rows(masked_result.readings, "record_id", "predicted") == rows(
        result.readings, "record_id", "predicted"
    )


def test_injury_risk_model_ranks_held_out_crashes_without_casualty_columns(
    spark, sample_tables, tmp_path
):
    crashes_df = table(spark, sample_tables, "crash_incidents").drop(
        "possblinj", "fatalities", "fatality", "records"
    )
    result = train_risk_model(crashes_df, str(tmp_path / "model"))
    test_rows = result.scores.where("split = 'test'").collect()
    positive_scores, negative_scores = (
        [row.risk for row in test_rows if row.injured is label]
        for label in (True, False)
    )
    expected_auc = statistics.mean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert expected_auc >= 0.65
    assert result.test_auc == pytest.approx(expected_auc, abs=0.005)
    assert rows(learning.learn_injury_risk(spark, sample_tables)) == rows(result.scores)


@pytest.mark.parametrize(
    ("query", "is_sound", "row_count"),
    [
        (learning.learn_file_router, "confidence BETWEEN 0.5 AND 1", 17),
        (learning.learn_missing_humidity, "predicted BETWEEN 0 AND 100", 15),
        (learning.learn_injury_risk, "risk BETWEEN 0 AND 1", 7),
    ],
)
def test_models_score_every_edge_case_row(
    spark, awkward_tables, query, is_sound, row_count
):
    assert rows(query(spark, awkward_tables), is_sound) == [(True,)] * row_count
