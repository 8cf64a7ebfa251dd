"""Tests for exact deduplication, using a Python group-by on the full text as the reference."""

import collections

from lakesift.llm import queries
from lakesift.llm.exact_dedup import (
    _flag_duplicate_candidates,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from lakesift.llm.key_filter import KeyBloomFilter
from tests.helpers import sort_rows, get_query_plan, rows
from tests.llm.corpora import (
    assert_query_matches_sql,
    assert_no_python_udfs,
    make_documents_df,
)

LONG_TEXT = "word " * 400_000
ROWS = [
    *enumerate(
        [
            "same",
            "same",
            "Same",
            "same ",
            "é",
            "é",
            None,
            "",
            LONG_TEXT + "a",
            LONG_TEXT + "b",
            LONG_TEXT + "a",
        ]
    ),
    (20, "repeated"),
    (20, "repeated"),
    (20, "one id, another text"),
    (None, "same"),
    (None, "no id"),
    (None, "no id"),
]


def groups():
    ids_by_text = collections.defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[text or ""].append(doc_id)
    return {
        text: sorted(ids, key=lambda x: -1 if x is None else x)
        for text, ids in ids_by_text.items()
    }


def test_assigns_duplicate_groups_and_keeps_one_row_per_group(spark, capsys):
    actual_df = find_exact_duplicates(make_documents_df(spark, ROWS), carry=["a.b"])
    expected = [
        (doc_id, ids[-1], len(ids), position == len(ids), "x")
        for ids in groups().values()
        for position, doc_id in enumerate(ids, 1)
    ]
    assert rows(actual_df) == sort_rows(expected)
    assert_no_python_udfs(get_query_plan(actual_df, capsys))


def test_drop_duplicates_preserves_all_columns(spark):
    docs_df = make_documents_df(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == sort_rows(
        (ids[-1], text) for text, ids in groups().items()
    )


def test_only_texts_with_same_length_and_prefix_are_fully_hashed(spark):
    docs_df = make_documents_df(
        spark, list(enumerate(["abc-1", "abc-2", "xyz-1", "abc-longer"]))
    )
    assert rows(
        _flag_duplicate_candidates(docs_df, ["doc_id"], prefix_bytes=3).where(
            "contested"
        ),
        "row.doc_id",
    ) == [(0,), (1,)]


def test_saturated_bloom_filter_has_no_false_negatives(spark):
    numbers_df = spark.range(3000)
    keys_df = numbers_df.where("id % 10 = 0")
    assert KeyBloomFilter(keys_df).narrow(numbers_df).count() == 300
    assert keys_df.subtract(
        KeyBloomFilter(keys_df, words=2).narrow(numbers_df)
    ).isEmpty()


def test_empty_input(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_tables):
    assert_query_matches_sql(spark, queries.exact_dedup, sample_tables)
