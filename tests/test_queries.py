"""Compare each query's schema and rows with its DuckDB SQL, if it has any, on the sample and edge-case tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from lakesift.queries import (
    catalog,
    conversion,
    deliveries,
    discovery,
    feeds,
    mapping,
    streams,
)
from lakesift.queries.statements import duckdb_sql
from tests.helpers import assert_schema_matches_sql, assert_matches_sql

QUERIES = [
    query
    for module in (catalog, streams, conversion, deliveries, discovery, feeds, mapping)
    for _, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and duckdb_sql(query)
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases in a thread pool, because a single query on tables this small leaves most cores idle."""

    def run_query(query, data_dir):
        result_df = query(spark, data_dir)
        return result_df.schema, result_df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["query"], case["tables"]): pool.submit(
            run_query, case["query"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_duckdb_sql(request, results, query, tables):
    schema, actual_rows = results[query, tables].result()
    assert_schema_matches_sql(
        schema, duckdb_sql(query), request.getfixturevalue(tables)
    )
    assert_matches_sql(actual_rows, duckdb_sql(query), request.getfixturevalue(tables))
