"""Test PII detection against reference rules and held-out labels. All personal data here is synthetic."""

import random
import re
import statistics

import pytest

from lakesift.llm.pii.detection import find_pii, redact_pii, train_pii_model
from lakesift.storage.workspace import materialize
from tests.helpers import sort_rows, get_query_plan, rows
from tests.llm.corpora import assert_no_python_udfs, make_documents_df, generate_prose

LABELLED_SCHEMA = "text string, findings array<struct<kind string, start int, end int>>"


def reference_rule_spans(text):
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def passes_luhn(value):
        weighted = (
            digit * (1 + position % 2)
            for position, digit in enumerate(extract_digits(value)[::-1])
        )
        return sum(sum(divmod(product, 10)) for product in weighted) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    matches = (
        (kind, match)
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )
    return [(kind, *match.span()) for kind, match in matches]


def generate_examples(seed, count):
    """Yield labelled examples in which the preceding words determine whether a number is PII."""
    rng = random.Random(seed)
    cases = [
        ("phone", "call ", "###-###-####"),
        (None, "order ", "###-###-####"),
        ("ssn", "SSN: ", "###-##-####"),
        ("birthdate", "born ", "19##-0#-1#"),
        (None, "", "19##-0#-1#"),
        ("email", "", "user## [at] example [dot] org"),
    ]
    for kind, context, template in rng.choices(cases, k=count):
        prefix, value = f"{generate_prose(rng, 6)} {context}", re.sub(
            "#", lambda _: str(rng.randrange(10)), template
        )
        yield f"{prefix}{value}, {generate_prose(rng, 4)}", [
            (kind, len(prefix), len(prefix) + len(value))
        ] * bool(kind)


@pytest.fixture(scope="module")
def model(spark):
    malformed_rows = [(None, None), ("order 123-456-7890", [None, ("phone", None, 3)])]
    return train_pii_model(
        make_documents_df(
            spark, [*generate_examples(18, 900), *malformed_rows], LABELLED_SCHEMA
        ),
        sample_rows=1000,
        trees=25,
    )


def test_detects_held_out_pii_and_ignores_other_numbers(spark, model, capsys):
    pii_df = find_pii(
        materialize(
            make_documents_df(spark, list(generate_examples(19, 400)), LABELLED_SCHEMA)
        ),
        model,
    )
    assert (
        statistics.mean(
            [span[:3] for span in row.pii] == row.findings for row in pii_df.collect()
        )
        >= 0.98
    )
    plan = get_query_plan(pii_df, capsys)
    assert_no_python_udfs(plan)
    assert "Exchange" not in plan


def test_rule_based_spans_are_always_reported(spark, model):
    rng = random.Random(20)
    fragments = [
        *"a_@.+- 0🚧",
        "@b.c",
        ".1",
        "1.2",
        ".255",
        ".0256",
        "+1 (",
        ") ",
        "4242 4242",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1200)]
    texts += [
        None,
        "",
        texts[0],
        "a@b.c_d@e.f",
        "1.2.3.999.1.2.3.4",
        "4242-4242-4242-4242",
    ]
    results = find_pii(
        make_documents_df(spark, [(None, text) for text in texts]), model
    ).collect()
    rule_spans = [
        (row.text, [span[:3] for span in row.pii if span.score is None])
        for row in results
    ]
    assert sort_rows(rule_spans) == sort_rows(
        (text, reference_rule_spans(text or "")) for text in texts
    )
    assert {span[0] for _, spans in rule_spans for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_long_texts_avoid_quadratic_time_and_stack_overflow(spark, model):
    fillers = ["a", "1", "1 ", "1.", "+", "a.", "1:", "x@y.z "]
    docs_df = make_documents_df(
        spark,
        list(enumerate(filler * 40_000 + "; me@example.org" for filler in fillers)),
    )
    assert rows(redact_pii(docs_df, model), "right(text, 9)") == [("; [EMAIL]",)] * len(
        fillers
    )


def test_redaction_masks_overlapping_spans_once_and_keeps_other_columns(spark, model):
    cases = {
        "🚧 me@example.org﻿ and call 555-010-9999.": "🚧 [EMAIL]﻿ and call [PHONE].",
        "x@10.0.0.1": "[EMAIL]",
        "nothing": "nothing",
        None: None,
    }
    docs_df = make_documents_df(
        spark, list(cases.items()), "text string, expected string"
    )
    redacted_df = redact_pii(docs_df.selectExpr("*", "0 AS PII"), model)
    assert redacted_df.columns == [*docs_df.columns, "pii"]
    assert [row.text for row in redacted_df.collect()] == [
        row.expected for row in redacted_df.collect()
    ]


def test_falls_back_to_rules_without_training_data(spark):
    assert train_pii_model(make_documents_df(spark, [], LABELLED_SCHEMA)) is None
    assert rows(
        find_pii(make_documents_df(spark, [(1, "call 555-010-9999 a@b.c")]), None),
        "pii.kind",
    ) == [(["email"],)]
    assert find_pii(make_documents_df(spark, []), None).isEmpty()
