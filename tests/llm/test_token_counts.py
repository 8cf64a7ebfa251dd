"""Test incremental token counts against a full re-encoding of the edited text."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from lakesift.llm import token_counts
from lakesift.llm.token_counts import CountTree, apply_edits, count_tokens
from lakesift.llm.vocabulary import PieceEncoder
from lakesift.storage.workspace import materialize
from tests.helpers import sort_rows, rows
from tests.llm.corpora import generate_edge_case_text, make_documents_df, generate_prose

SCHEMA = "doc_id bigint, text string, edits array<struct<start bigint, deleted bigint, inserted string>>"


@pytest.mark.parametrize("leaf_pieces", [1, 3, 32])
def test_count_tree_stays_exact_after_random_edits(
    ranks, tokenize, monkeypatch, leaf_pieces
):
    monkeypatch.setattr(token_counts, "LEAF_PIECES", leaf_pieces)
    rng = random.Random(leaf_pieces)
    encoder = PieceEncoder(ranks)
    for _ in range(120):
        text = generate_edge_case_text(rng, rng.randrange(60))
        tree = CountTree.of_text(text, encoder)
        for _ in range(25):
            start = rng.randint(0, len(text))
            end = min(start + rng.choice([0, 0, 1, 2, 9, 5000]), len(text))
            text = (
                text[:start]
                + generate_edge_case_text(rng, rng.choice([0, 0, 1, 1, 3, 200]))
                + text[end:]
            )
            tree.follow(text, start, end, encoder)
            assert (tree.chars[1], tree.tokens[1]) == (len(text), len(tokenize(text)))
        for sums in (tree.chars, tree.tokens):
            assert all(
                sums[node] == sums[2 * node] + sums[2 * node + 1]
                for node in range(1, len(sums) // 2)
            )


def test_materialized_trees_have_exact_sums_and_update_after_edits(
    spark, ranks, tokenize
):
    rng = random.Random(11)
    texts = [generate_edge_case_text(rng, rng.randrange(300)) for _ in range(200)] + [
        " a" * size for size in range(130)
    ]
    edits = [
        (
            rng.randint(0, len(text)),
            rng.choice([0, 3, 400]),
            generate_edge_case_text(rng, 3),
        )
        for text in texts
    ]
    records = [
        (doc_id, text, [edit]) for doc_id, (text, edit) in enumerate(zip(texts, edits))
    ]
    counts_df = materialize(
        count_tokens(make_documents_df(spark, records, SCHEMA), ranks)
    )
    for row in counts_df.collect():
        assert (row.count_tree.chars[1], row.n_tokens) == (
            len(row.text),
            len(tokenize(row.text)),
        )
        for sums in row.count_tree:
            assert all(
                sums[node] == sums[2 * node] + sums[2 * node + 1]
                for node in range(1, len(sums) // 2)
            )

    edited_texts = [
        text[:start] + inserted + text[start + deleted :]
        for _, text, [(start, deleted, inserted)] in records
    ]
    with_null_trees_df = counts_df.withColumn(
        "count_tree", expr("IF(doc_id % 7 = 0, NULL, count_tree)")
    )
    actual = rows(
        apply_edits(with_null_trees_df, "edits", ranks), "doc_id", "text", "n_tokens"
    )
    assert actual == sort_rows(
        (doc_id, text, len(tokenize(text))) for doc_id, text in enumerate(edited_texts)
    )


def test_editing_long_text_reencodes_only_nearby_characters(spark, ranks, tokenize):
    text = generate_prose(random.Random(10), 200_000)
    counts_df = materialize(
        count_tokens(
            make_documents_df(spark, [(1, text, [(700_000, 5, " it's new")])], SCHEMA),
            ranks,
        )
    )
    edited_row = apply_edits(counts_df, "edits", ranks).first()
    assert counts_df.first().n_tokens == len(tokenize(text))
    assert edited_row.n_tokens == len(
        tokenize(text[:700_000] + " it's new" + text[700_005:])
    )
    assert edited_row.reencoded_chars < 700


def test_edge_case_edits_and_rows(spark, ranks, tokenize):
    cases = [
        (1, None, [(0, 0, "from nothing")], "from nothing"),
        (2, "all gone", [(-3, 99, None)], ""),
        (3, "untouched", None, "untouched"),
        (4, "ab", [None, (None, 1, "x"), (99, None, "c"), (1, -1, "")], "abc"),
        *[(None, "ad", [(1, 0, "c"), (1, 0, "b"), (1, 0, "b")], "abbcd")] * 2,
    ]
    counts_df = count_tokens(
        make_documents_df(spark, [case[:3] for case in cases], SCHEMA), ranks
    )
    expected = [
        (doc_id, edited_text, len(tokenize(edited_text)))
        for doc_id, _, _, edited_text in cases
    ]
    assert rows(
        apply_edits(counts_df, "edits", ranks), "doc_id", "text", "n_tokens"
    ) == sort_rows(expected)
    with pytest.raises(PySparkException, match="has changed since it was counted"):
        apply_edits(
            counts_df.withColumn("text", lit("swapped")), "edits", ranks
        ).collect()


def test_empty_input(spark, ranks):
    assert apply_edits(
        count_tokens(make_documents_df(spark, [], SCHEMA), ranks), "edits", ranks
    ).isEmpty()
