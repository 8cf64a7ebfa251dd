"""Test sketch similarity estimates against exact shingle sets."""

import random

import pytest

from lakesift.llm.fingerprints import ScaledSketcher, serialize_sketch
from tests.helpers import sort_rows, rows
from tests.llm.corpora import make_documents_df, generate_prose, shingles_of

PAIRS_SCHEMA = "doc_id bigint, text string, other string"


def compare_pairs(spark, pairs, sketcher):
    left_sketch = sketcher.sketch("text")
    right_sketch = sketcher.sketch("other")
    docs_df = make_documents_df(
        spark, [(doc_id, *pair) for doc_id, pair in enumerate(pairs)], PAIRS_SCHEMA
    )
    scores_df = docs_df.select(
        "doc_id",
        sketcher.resemblance(left_sketch, right_sketch),
        sketcher.containment(left_sketch, right_sketch),
    )
    return [row[1:] for row in sorted(scores_df.collect())]


@pytest.mark.parametrize(("fraction", "error"), [(1, 1e-12), (1 / 8, 0.08)])
def test_estimates_are_accurate_for_very_different_document_sizes(
    spark, fraction, error
):
    rng = random.Random(11)
    long_text = generate_prose(rng, 200_000)
    pairs = [
        (long_text[-12_000:], long_text),
        (long_text[:9000] + generate_prose(rng, 1400), long_text),
        (long_text, long_text[:600_000]),
    ]
    for pair, estimates in zip(
        pairs, compare_pairs(spark, pairs, ScaledSketcher(fraction))
    ):
        left, right = map(shingles_of, pair)
        assert estimates == pytest.approx(
            (len(left & right) / len(left | right), len(left & right) / len(left)),
            abs=error,
        )


def test_texts_too_short_to_be_sampled(spark):
    pairs = [
        (None, ""),
        ("", "word"),
        ("One  word", "one word"),
        ("one word", "another word"),
    ]
    assert compare_pairs(spark, pairs, ScaledSketcher(1e-6)) == [
        (1, None),
        (0, None),
        (1, None),
        (0, None),
    ]


def test_merged_sketches_equal_the_sketch_of_the_union(spark):
    rng = random.Random(12)
    sketcher = ScaledSketcher(width=1)
    pairs = [
        (None, generate_prose(rng, left_size), generate_prose(rng, right_size))
        for left_size in (0, 1, 3, 300)
        for right_size in (0, 2, 200)
    ]
    docs_df = make_documents_df(spark, pairs * 2, PAIRS_SCHEMA).selectExpr(
        "*", "concat_ws(' ', text, other) AS joined"
    )
    merged_sketch = sketcher.merge(sketcher.sketch("text"), sketcher.sketch("other"))
    sketches_df = docs_df.withColumns(
        {"merged": merged_sketch, "whole": sketcher.sketch("joined")}
    )
    assert (
        rows(
            sketches_df.select(serialize_sketch("merged") == serialize_sketch("whole"))
        )
        == [(True,)] * 24
    )


def test_containment_in_pool(spark):
    rng = random.Random(13)
    sketcher = ScaledSketcher()
    pooled_texts = [generate_prose(rng, 900) for _ in range(3)]
    unseen_text = generate_prose(rng, 900)

    def make_sketches_df(texts):
        return make_documents_df(spark, list(enumerate(texts))).withColumn(
            "sketch", sketcher.sketch("text")
        )

    pool = sketcher.pool(make_sketches_df(pooled_texts))
    containment_df = sketcher.containment_in_pool(
        make_sketches_df([pooled_texts[1], unseen_text, None]), pool
    )
    assert rows(containment_df) == sort_rows([(0, 1.0), (1, 0.0), (2, None)])
    assert sketcher.containment_in_pool(make_sketches_df([]), pool).isEmpty()
