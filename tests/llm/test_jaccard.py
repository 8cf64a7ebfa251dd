"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import collections
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from lakesift.llm import queries
from lakesift.llm.jaccard.join import JaccardJoin
from lakesift.llm.jaccard.tiles import Tile
from lakesift.llm.shingles import build_shingle_sets
from tests.helpers import assert_same_rows, sort_rows, rows, settings
from tests.llm.corpora import (
    NO_COALESCE_CONF,
    assert_query_matches_sql,
    make_documents_df,
    generate_prose,
    shingles_of,
)


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = rng.choices(
            ["new", "other"], k=rng.randrange(2)
        )
    return " ".join(words)


def make_numbered_words(count):
    return " ".join(f"w{i}" for i in range(count))


@pytest.fixture(scope="module")
def corpus():
    """Build borderline near-duplicates, a chain of edits, a shared passage, and pairs at and just below the threshold."""
    rng = random.Random(2)
    original = generate_prose(rng, 90)
    passage = generate_prose(rng, 70)
    long_text = generate_prose(rng, 60_000)
    texts = [apply_random_edits(rng, original, rng.randrange(7)) for _ in range(150)]
    texts += itertools.accumulate(
        range(40),
        lambda text, _: apply_random_edits(rng, text, 2),
        initial=generate_prose(rng, 80),
    )
    texts += [
        f"{passage} {generate_prose(rng, rng.randrange(4, 40))}" for _ in range(80)
    ]
    texts += [
        make_numbered_words(7),
        make_numbered_words(8),
        make_numbered_words(304),
        make_numbered_words(404),
        make_numbered_words(538),
        long_text,
        apply_random_edits(rng, long_text, 900),
    ]
    texts += [
        None,
        "",
        " \n",
        "Few words",
        "few\tWORDS ",
        "few",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
    ]
    return list(zip(rng.sample(range(-50, 950), len(texts)), texts))


@pytest.fixture(scope="module")
def join(spark, corpus):
    with settings(spark, NO_COALESCE_CONF):
        return JaccardJoin(make_documents_df(spark, corpus), tile_sets=6)


def reference_similar_pairs(shingle_sets):
    pairs = itertools.combinations(
        sorted(doc_id for doc_id in shingle_sets if shingle_sets[doc_id]), 2
    )
    pair_stats = (
        (
            left,
            right,
            len(shingle_sets[left] & shingle_sets[right]),
            len(shingle_sets[left]) + len(shingle_sets[right]),
        )
        for left, right in pairs
    )
    return [
        (left, right, overlap / (total - overlap))
        for left, right, overlap, total in pair_stats
        if 7 * overlap >= 3 * total
    ]


def reference_connected_components(shingle_sets):
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for left, right, _ in reference_similar_pairs(shingle_sets):
        low, high = sorted((labels[left], labels[right]))
        labels = {
            doc_id: low if label == high else label for doc_id, label in labels.items()
        }
    return labels


def test_components_match_brute_force(corpus, join):
    shingle_sets = {doc_id: shingles_of(text) for doc_id, text in corpus}
    labels = reference_connected_components(shingle_sets)
    component_sizes = collections.Counter(labels.values())
    expected = [
        (doc_id, len(shingle_sets[doc_id]), label, component_sizes[label])
        for doc_id, label in labels.items()
    ]
    assert rows(join.components()) == sort_rows(expected)


def test_pairs_and_members_match_brute_force(corpus, join):
    shingle_sets = {
        doc_id: shingles_of(text) for doc_id, text in sorted(corpus, reverse=True)
    }
    min_id_by_set = {
        shingles: doc_id for doc_id, shingles in shingle_sets.items() if shingles
    }
    expected = [
        (doc_id, len(shingles), min_id_by_set.get(shingles, doc_id))
        for doc_id, shingles in shingle_sets.items()
    ]
    assert rows(join.members()) == sort_rows(expected)
    assert_same_rows(
        join.pairs().collect(),
        reference_similar_pairs(
            {doc_id: shingle_sets[doc_id] for doc_id in min_id_by_set.values()}
        ),
    )


def test_keeps_one_row_per_component_with_null_and_duplicate_ids(spark):
    records = [
        (None, make_numbered_words(40)),
        (7, make_numbered_words(41)),
        (7, make_numbered_words(41)),
        (8, make_numbered_words(42)),
    ]
    records += [
        (8, "one id, another text"),
        (None, "no id"),
        (3, ""),
        (3, ""),
        (4, None),
    ]
    docs_df = make_documents_df(spark, records)
    deduplicated_df = JaccardJoin(docs_df).survivors()
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (7, make_numbered_words(41)),
        (8, "one id, another text"),
        (None, "no id"),
        (3, ""),
        (4, None),
    ]
    assert rows(deduplicated_df, "doc_id", "text") == sort_rows(expected)


def test_empty_input(spark):
    assert JaccardJoin(make_documents_df(spark, [])).components().isEmpty()


def test_query_matches_reference_sql(spark, sample_tables):
    assert_query_matches_sql(spark, queries.jaccard_components, sample_tables)


def test_shingle_hashing_preserves_intersection_sizes():
    rng = random.Random(3)
    fragments = ["a", "A", "\x00", "é", "abcdefgh", " ", " ", "\x0b", "\x1f"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(300)]
    hashed_sets = [
        set(hashes)
        for hashes in build_shingle_sets(pa.array(["skipped", *texts])[1:], 2)
        .to_arrow()
        .to_pylist()
    ]
    shingle_sets = [shingles_of(text, 2) for text in texts]
    for i, j in itertools.combinations_with_replacement(range(len(texts)), 2):
        assert len(hashed_sets[i] & hashed_sets[j]) == len(
            shingle_sets[i] & shingle_sets[j]
        )


def test_tile_overlaps_derived_from_base_set_are_exact():
    rng = random.Random(4)
    set_groups = [
        [set(rng.sample(range(6000), rng.choice([1, 2000, 5500]))) for _ in range(n)]
        for n in (1, 2, 7)
    ]
    tiles = [
        Tile.of(
            np.arange(len(sets)),
            np.array([*map(len, sets)]),
            np.concatenate([*map(sorted, sets)]),
        )
        for sets in set_groups
    ]
    for (left_sets, left_tile), (right_sets, right_tile) in itertools.product(
        zip(set_groups, tiles), repeat=2
    ):
        assert left_tile.overlaps(right_tile).tolist() == [
            [len(left & right) for right in right_sets] for left in left_sets
        ]
