"""Tests that registering a large catalog takes few Spark SQL calls and still produces the same tables."""

import re

import pytest
from pyspark.sql import SparkSession

from lakesift.catalog.crawler import Crawler
from tests.helpers import get_query_plan, rows, settings, write_tree

TOWNS = [f"town{number}" for number in range(48)]


@pytest.fixture
def calls(monkeypatch):
    """Record the SQL text of every ``SparkSession.sql`` call."""
    statements, original_sql = [], SparkSession.sql
    monkeypatch.setattr(
        SparkSession,
        "sql",
        lambda session, text: statements.append(text) or original_sql(session, text),
    )
    return statements


def test_falls_back_to_single_statements_when_sql_scripting_is_disabled(
    spark, database, root
):
    with settings(spark, {"spark.sql.scripting.enabled": "false"}):
        Crawler(database).crawl(write_tree(root, {"rain/a": "a,b\n1,2\n"}))
        assert rows(spark.table(database.qualify("rain"))) == [(1, 2)]


def test_partitions_are_discovered_once_and_registered_in_batches(
    spark, database, root, calls, capsys
):
    files = {
        f"{town}/year={year}/a": f"name,n\n{town},1\n"
        for town in TOWNS
        for year in ("07", "7")
    }
    crawl = Crawler(database, partitioned=True).crawl(
        write_tree(root, files | {"clash/year=7/a": "t,T\n1,2\n"})
    )
    assert len(calls) < len(TOWNS)
    assert "Aggregate" not in get_query_plan(crawl.partitions, capsys)
    assert crawl.partitions.count() == len(files) + 1
    for town in (TOWNS[0], TOWNS[-1]):
        assert rows(spark.table(database.qualify(town))) == [
            (town, 1, "07"),
            (town, 1, "7"),
        ]


def test_partition_paths_are_parsed_once_per_crawl(database, root, capsys):
    crawl = Crawler(database, partitioned=True).crawl(
        write_tree(root, {"fines/year=2024/ward=07/a": "a,b\n1,2\n"})
    )
    assert "regexp_extract" not in get_query_plan(crawl.files.files, capsys)
    assert rows(crawl.files.files, "folder", "partition_values") == [
        ("fines", ["2024", "07"])
    ]
