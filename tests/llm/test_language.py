"""Test language identification against held-out labels."""

import random
import statistics
import zlib

import numpy as np
import pytest

from lakesift.llm import queries
from lakesift.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from lakesift.queries.inputs import table
from tests.helpers import get_query_plan, rows
from tests.llm.corpora import make_documents_df, generate_prose

SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def labelled():
    """Build imbalanced training data with one rare language and some rows that lack usable text or a label."""
    rng = random.Random(5)
    languages = ["en"] * 300 + ["de"] * 60 + ["es"] * 8
    records = [
        (doc_id, generate_prose(rng, 60, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    return [
        *records,
        records[0],
        (None, "the thing", "en"),
        (400, None, "fi"),
        (401, "123", "fi"),
        (402, "words", None),
    ]


@pytest.fixture(scope="module")
def model(spark, labelled):
    return train_language_model(
        make_documents_df(spark, labelled, SCHEMA), sample_rows=200, steps=80
    )


def test_pools_scores_over_full_text_and_marks_texts_without_letters_undetermined(
    spark, model, capsys
):
    rng = random.Random(6)
    mostly_german = f"{generate_prose(rng, 20_000)} {generate_prose(rng, 60_000, 'de')}"
    records = [
        (1, generate_prose(rng, 15, "es")),
        (2, mostly_german),
        (3, None),
        (4, ""),
        (5, "12 — 🚧"),
        (None, "the thing"),
    ]
    predictions_df = identify_languages(
        make_documents_df(spark, records + records[:1]), model
    )
    predictions = {
        row.doc_id: (row.lang_pred, row.score) for row in predictions_df.collect()
    }

    assert model.languages == ("de", "en", "es")
    assert (predictions_df.count(), predictions_df.distinct().count()) == (7, 6)
    assert (predictions[1][0], predictions[None][0]) == ("es", "en")
    assert predictions[2] == ("de", pytest.approx(0.77, abs=0.07))
    assert predictions[3] == predictions[4] == predictions[5] == ("und", 0)
    assert (
        get_query_plan(
            identify_languages(make_documents_df(spark, records), model), capsys
        ).count("best_language(")
        == 1
    )


def test_filter_drops_low_scoring_documents_and_leaves_others_unchanged(spark, model):
    rng = random.Random(7)
    multilingual_text = " ".join(
        generate_prose(rng, 50, lang) for lang in model.languages
    )
    docs_df = make_documents_df(
        spark,
        [(1, generate_prose(rng, 50)), (2, multilingual_text), (3, None), (4, "...")],
    )
    assert rows(filter_by_language_score(docs_df, model, 0.6)) == rows(
        docs_df.where("doc_id = 1")
    )


def test_training_is_independent_of_partitioning(spark, labelled, model):
    retrained_model = train_language_model(
        make_documents_df(spark, labelled[::-1], SCHEMA).coalesce(1),
        sample_rows=200,
        steps=80,
    )
    assert all(
        np.array_equal(values, model.network.weights[name])
        for name, values in retrained_model.network.weights.items()
    )


@pytest.mark.parametrize(
    ("taught", "expected"), [([], ("und", 0.0)), ([(1, "only", "en")], ("en", 1.0))]
)
def test_model_trained_on_zero_or_one_language(spark, taught, expected):
    model = train_language_model(make_documents_df(spark, taught, SCHEMA))
    docs_df = make_documents_df(spark, [(1, "words")])
    assert rows(identify_languages(docs_df, model), "lang_pred", "score") == [expected]
    assert filter_by_language_score(docs_df, model, 0.5).count() == 1
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()


def test_query_classifies_held_out_documents(spark, sample_tables):
    predictions = (
        queries.language_id(spark, sample_tables)
        .join(table(spark, sample_tables, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        statistics.mean(
            row.lang_pred == row.lang for row in predictions if row.held_out
        )
        >= 0.98
    )
