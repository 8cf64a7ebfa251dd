"""Train the boosted-tree PII classifier on labelled text, and use it to detect and redact spans."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakesift.functions.sql import let, literals, matches
from lakesift.llm.models.boosting import BoostedTrees
from lakesift.llm.models.calibration import Calibration, bounded_sample, holdout_mask
from lakesift.llm.pii.candidates import (
    CANDIDATE_MATCHERS,
    PII_KINDS,
    RULE_MATCHERS,
    PREFILTERS,
    PatternMatcher,
    candidate_features,
)
from lakesift.llm.spans import mask_spans, prefix_scan


@dataclass(frozen=True)
class PiiModel:
    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]

    def accepted(self, candidates: str) -> str:
        """Build SQL that keeps the candidates whose probability meets the threshold for their kind."""
        margin = let(
            "inputs", candidate_features("candidate"), self.trees.margin_sql("inputs")
        )
        score = f"0.5 + 0.5 * tanh(0.5 * ({self.calibration.slope}D * {margin} + {self.calibration.intercept}D))"
        span = (
            f"struct(candidate.kind, candidate.start, candidate.end, {score} AS score)"
        )
        thresholds = ", ".join(
            f"'{kind}', {threshold}D" for kind, threshold in self.thresholds.items()
        )
        scored = f"transform({candidates}, candidate -> {span})"
        return f"filter({scored}, span -> span.score >= map({thresholds})[span.kind])"


def train_pii_model(
    labelled_df: DataFrame,
    *,
    sample_rows: int = 20_000,
    min_recall: float = 0.97,
    trees: int = 60,
    depth: int = 4,
    seed: int = 0,
) -> PiiModel | None:
    """Train the classifier on rows of ``text`` and ``findings`` (the ``kind``, ``start`` and ``end`` of each PII span).

    A candidate is a positive example if it covers at least half of a finding of the same kind, and negative
    otherwise. At most ``sample_rows`` distinct examples are used. A quarter of them are held out to calibrate the
    scores and set per-kind thresholds for ``min_recall``. Returns None if either class has fewer than four examples.
    """
    overlap = (
        "least(finding.end, candidate.end) - greatest(finding.start, candidate.start)"
    )
    covers_finding = f"finding.kind = candidate.kind AND 2 * ({overlap}) >= finding.end - finding.start"
    examples_df = labelled_df.selectExpr(
        "findings",
        f"explode({_evaluate_on_text(_concat_spans(CANDIDATE_MATCHERS))}) AS candidate",
    ).selectExpr(
        "xxhash64(candidate) AS identity",
        "candidate.kind",
        f"{candidate_features('candidate')} AS inputs",
        f"exists(findings, finding -> {covers_finding}) IS TRUE AS label",
    )
    sample = bounded_sample(examples_df, sample_rows, seed)
    labels = np.array([row.label for row in sample], bool)
    if (is_holdout := holdout_mask(labels)) is None:
        return None
    features = np.array([row.inputs for row in sample])
    kinds = np.array([row.kind for row in sample])
    model = BoostedTrees.fit(features[~is_holdout], labels[~is_holdout], trees, depth)
    margins = model.margins(features)
    calibration = Calibration.fit(margins[is_holdout], labels[is_holdout], min_recall)
    by_kind = {
        kind: calibration.recalling(
            margins[is_holdout & labels & (kinds == kind)], min_recall
        )
        for kind in PII_KINDS
    }
    return PiiModel(
        model,
        calibration,
        {
            kind: kind_calibration.threshold
            for kind, kind_calibration in by_kind.items()
        },
    )


def find_pii(docs: DataFrame, model: PiiModel | None) -> DataFrame:
    """Add or replace the ``pii`` column, an array of spans with ``kind``, ``start``, ``end`` and ``score``.

    Offsets are in code points and the end is exclusive. Spans are sorted by kind in ``PII_KINDS`` order, then by
    start. Rule matches are always kept and have a null score; without a model, they are the only spans returned.
    An accepted candidate is added unless another span contains it, and among candidates with identical offsets
    the highest-scoring one is kept. Null and empty texts have no spans. The result depends only on the text, so
    duplicate rows get the same spans.
    """
    spans = f"transform({_concat_spans(RULE_MATCHERS)}, span -> struct(span.kind, span.start, span.end, double(NULL) AS score))"
    if model:
        spans = _drop_contained_spans(
            f"concat({spans}, {model.accepted(_concat_spans(CANDIDATE_MATCHERS))})"
        )
    spans = _sort_spans(
        spans, f"array_position(array({literals(PII_KINDS)}), span.kind)", "span.start"
    )
    return docs.withColumn("pii", expr(_evaluate_on_text(spans)))


def redact_pii(docs: DataFrame, model: PiiModel | None) -> DataFrame:
    """Run :func:`find_pii` and replace each span in ``text`` with a placeholder like ``[EMAIL]``. Nulls stay null."""
    return find_pii(docs, model).withColumn(
        "text", expr(mask_spans("make_valid_utf8(text)", "pii"))
    )


def _evaluate_on_text(spans: str) -> str:
    """Bind the sanitized text and prefilter results for a span expression, evaluating each prefilter once per row."""
    for name, pattern in PREFILTERS.items():
        spans = let(name, matches("text", pattern), spans)
    return let("text", "make_valid_utf8(coalesce(string(text), ''))", spans)


def _concat_spans(matchers: Sequence[PatternMatcher]) -> str:
    return f"concat({', '.join(matcher.spans('text') for matcher in matchers)})"


def _drop_contained_spans(spans: str) -> str:
    sorted_spans = _sort_spans(spans, "span.start", "-span.end", "-span.score")
    max_ends = let("ends", "ordered.end", prefix_scan("ends", "greatest({}, {})"))
    keep_condition = "span.score IS NULL OR span.end > coalesce(get(reaches, i - 1), 0)"
    return let(
        "ordered",
        sorted_spans,
        let("reaches", max_ends, f"filter(ordered, (span, i) -> {keep_condition})"),
    )


def _sort_spans(spans: str, *sort_keys: str) -> str:
    fields = ", ".join(f"{key} AS key{i}" for i, key in enumerate(sort_keys))
    return (
        f"sort_array(transform({spans}, span -> struct({fields}, span AS span))).span"
    )
