"""Test helpers for building small file trees and comparing results."""

import collections
import contextlib
import csv
import math
from pathlib import Path

import duckdb
from pyspark.sql.pandas.types import from_arrow_schema

TABLES = (
    "landing_files",
    "landing_lines",
    "lake_files",
    "lake_lines",
    "weather_readings",
    "crash_incidents",
    "mapping_jobs",
    "mapping_entries",
)


def write_tree(root: Path, files: dict[str, str]) -> str:
    for key, text in files.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(text.encode())
    return str(root)


def read_tree(root) -> dict[str, str]:
    return {
        str(path.relative_to(root)): path.read_bytes().decode()
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def read_csv_records(folder) -> list[dict]:
    """Read the records of all non-hidden CSV files in a folder without using Spark."""
    records = []
    for path in sorted(Path(folder).glob("[!._]*.*")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame, or the given column expressions, as tuples in a deterministic order."""
    return sorted(
        (tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()),
        key=repr,
    )


def sort_rows(expected) -> list[tuple]:
    return sorted(expected, key=repr)


def connect_duckdb(data_dir: str):
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def assert_same_rows(actual, expected) -> None:
    """Assert that two multisets of rows are equal, rounding floats to allow for differences in summation order."""
    actual, expected = (
        collections.Counter(map(_normalize_value, side)) for side in (actual, expected)
    )
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


def assert_matches_sql(result, sql: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(sql)
    assert_same_rows(
        ([row[name] for name in expected.columns] for row in result),
        expected.fetchall(),
    )


def assert_schema_matches_sql(schema, sql: str, data_dir: str) -> None:
    """Assert that the schema has the SQL's columns, in order and type. The SQL may omit columns with unspecified values."""
    expected_schema = from_arrow_schema(
        connect_duckdb(data_dir).sql(sql).limit(0).to_arrow_table().schema, True
    )
    actual_fields = [
        field.simpleString() for field in schema if field.name in expected_schema.names
    ]
    assert actual_fields == [field.simpleString() for field in expected_schema]


@contextlib.contextmanager
def settings(spark, values: dict):
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def count_discovered_files(spark) -> int:
    """Return the number of files discovered by Spark's file indexes since the application started."""
    return (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED().getCount()
    )


def get_query_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.10g}")
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value
