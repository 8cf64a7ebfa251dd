"""Test secret scanning against reference rules and held-out labels. All credentials here are synthetic."""

import random
import re
import statistics
import string

import pytest

from lakesift.llm.secret_scan import find_secrets, train_secret_model
from tests.helpers import sort_rows, rows
from tests.llm.corpora import make_documents_df, generate_prose

LABELLED_SCHEMA = "text string, findings array<struct<start int, end int>>"


def reference_rule_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_examples(seed, count):
    """Yield labelled examples in which both the value and its context determine whether it is a secret."""
    rng = random.Random(seed)
    for _ in range(count):
        context = rng.choice(["Bearer ", "auth: ", "build ", "request id: "])
        random_token = "".join(rng.choices(string.ascii_letters + string.digits, k=28))
        value = rng.choice([random_token, random_token, "placeholder_1"])
        prefix = f"{generate_prose(rng, 6)} {context}"
        is_secret = context in ("Bearer ", "auth: ") and value != "placeholder_1"
        yield f"{prefix}{value} {generate_prose(rng, 4)}", [
            (len(prefix), len(prefix) + len(value))
        ] * is_secret


@pytest.fixture(scope="module")
def model(spark):
    malformed_rows = [(None, None), ("build abcdefg12", [None, (None, 3)])]
    return train_secret_model(
        make_documents_df(
            spark, [*generate_examples(15, 1500), *malformed_rows], LABELLED_SCHEMA
        ),
        sample_rows=1200,
        steps=150,
    )


def test_detects_held_out_secrets_and_ignores_other_strings(spark, model):
    held_out = find_secrets(
        make_documents_df(spark, list(generate_examples(16, 600)), LABELLED_SCHEMA),
        model,
    ).collect()
    matches_label = [
        [span[1:3] for span in row.secrets] == row.findings for row in held_out
    ]
    for has_secret in (True, False):
        assert (
            statistics.mean(
                is_correct
                for is_correct, row in zip(matches_label, held_out)
                if bool(row.findings) == has_secret
            )
            >= 0.97
        )
    assert all(
        span.kind == "learned" and 0 < span.score <= 1
        for row in held_out
        for span in row.secrets
    )


def test_rule_based_spans_are_always_reported(spark, model):
    rng = random.Random(17)
    fragments = [
        "Token",
        "toKen",
        "api_key",
        "secret",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "ABCDEF",
        "0123abcd" * 2,
        "a" * 8,
        "🚧",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(500)]
    texts += [
        None,
        "",
        texts[0],
        "f" * 32,
        "word " * 300_000 + "passwd=" + "a1" * 100_000,
    ]
    results = find_secrets(
        make_documents_df(spark, [(None, text) for text in texts]), model
    ).collect()
    rule_spans = [
        (row.text, [span[:3] for span in row.secrets if span.score is None])
        for row in results
    ]
    assert sort_rows(rule_spans) == sort_rows(
        (text, reference_rule_spans(text or "")) for text in texts
    )


def test_falls_back_to_rules_without_training_data(spark):
    untrained_model = train_secret_model(make_documents_df(spark, [], LABELLED_SCHEMA))
    docs_df = make_documents_df(
        spark, [(1, "Bearer aB3dE5gH7jK9 token=12345678")]
    ).selectExpr("*", "0 AS secrets")
    assert rows(find_secrets(docs_df, untrained_model), "secrets.kind") == [
        (["assign"],)
    ]
    assert find_secrets(make_documents_df(spark, []), untrained_model).isEmpty()
