"""Test source mixing against a reference implementation of budget allocation."""

import collections
import itertools
import random

import pytest

from lakesift.llm.mixing import MixConfig, mix, plan_mix
from lakesift.llm.queries import STANDARD_MIX
from lakesift.storage.workspace import create_small_dataframe
from tests.helpers import get_query_plan, rows, settings
from tests.llm.corpora import (
    NO_COALESCE_CONF,
    assert_no_python_udfs,
    make_documents_df,
    split_words,
)

SCHEMA = "doc_id bigint, text string, source string"
# Sorted by code point, which differs from UTF-16 code unit order for these values.
SOURCES = ["", "B", "a", "￿", "🚧", None]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    sources = rng.choices(SOURCES, [1, 8, 4, 1, 2, 3], k=600)
    records = [
        (doc_id, "w\x0b " * rng.randint(1, 30), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *records,
        (600, None, "a"),
        (601, " \t\r", "a"),
        (None, "no\xa0id", "B"),
        *[(602, "said twice", "B")] * 2,
    ]


@pytest.fixture(scope="module")
def plan(spark, corpus):
    with settings(spark, NO_COALESCE_CONF):
        return plan_mix(make_documents_df(spark, corpus, SCHEMA), STANDARD_MIX)


def reference_targets(sizes, weights, budget, max_epochs):
    capped = set()
    while True:
        remaining_budget = budget - sum(max_epochs * sizes[source] for source in capped)
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes.keys() - capped
        }
        if not (
            over_cap := {
                source
                for source in targets
                if targets[source] > max_epochs * sizes[source]
            }
        ):
            return targets | {source: max_epochs * sizes[source] for source in capped}
        capped |= over_cap


def test_each_source_is_within_one_document_of_its_target(corpus, plan, capsys):
    source_by_doc_id = {doc_id: source for doc_id, _, source in corpus}
    sizes = collections.Counter()
    sampled_words = collections.Counter()
    for _, text, source in corpus:
        sizes[source] += len(split_words(text))
    targets = reference_targets(
        sizes, dict(zip(SOURCES, itertools.cycle([5, 2, 1]))), 1.5 * sizes.total(), 2
    )

    plan_rows = plan.collect()
    assert collections.Counter(
        (row.doc_id, row.size) for row in plan_rows
    ) == collections.Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in corpus
    )
    for row in plan_rows:
        source = source_by_doc_id[row.doc_id]
        sampled_words[source] += row.taken
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
    assert all(abs(sampled_words[source] - targets[source]) < 30 for source in SOURCES)
    assert 0 <= 1.5 * sizes.total() - sampled_words.total() < 30
    assert_no_python_udfs(get_query_plan(plan, capsys))


def test_mix_is_independent_of_partitioning_and_prefix_preserves_source_proportions(
    spark, corpus, plan
):
    docs_df = make_documents_df(spark, corpus[::-1], SCHEMA).coalesce(1)
    mixed = mix(docs_df, STANDARD_MIX)
    assert mixed.columns == [*docs_df.columns, "mix_offset"]
    mixed = sorted(mixed.collect(), key=lambda row: row.mix_offset)
    planned_copies = collections.Counter(
        row.doc_id for row in plan.collect() for _ in range(row.copies)
    )
    assert collections.Counter(row.doc_id for row in mixed) == planned_copies

    def count_words_before(offset):
        return collections.Counter(
            row.source
            for row in mixed
            if row.mix_offset < offset
            for _ in split_words(row.text)
        )

    total_counts = count_words_before(float("inf"))
    prefix_counts = count_words_before(total_counts.total() / 3)
    assert all(
        abs(prefix_counts[source] - total_counts[source] / 3) < 60 for source in SOURCES
    )


def test_explicit_weights_exclude_other_sources_and_max_epochs_caps_targets(spark):
    records = [
        (1, "w " * 500_000, "long"),
        (2, "a b", None),
        (3, "a b", "unnamed"),
        (4, "a b", "negative"),
    ]
    weights_df = create_small_dataframe(
        spark,
        [("long", 1.0), (None, 2.0), ("negative", -1.0)],
        "source string, weight double",
    )
    plan_df = plan_mix(
        make_documents_df(spark, records, SCHEMA),
        MixConfig(weights_df, budget_share=9, max_epochs=3),
    )
    assert rows(plan_df, "doc_id", "target", "copies") == [
        (1, 1_500_000, 3),
        (2, 6, 3),
        (3, 0, 0),
        (4, 0, 0),
    ]


def test_empty_input(spark):
    assert plan_mix(make_documents_df(spark, [], SCHEMA), STANDARD_MIX).isEmpty()
