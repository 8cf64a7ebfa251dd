"""Detect credentials in text using fixed rules, plus a character-level CNN for secrets the rules miss.

High-recall patterns generate the candidates, and the CNN scores each full candidate together with its surrounding
context. Scores are calibrated on a holdout set, and the threshold is chosen to meet the required recall on that
set.
"""

import bisect
import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from lakesift.llm.models.calibration import (
    REJECT_ALL,
    Calibration,
    bounded_sample,
    holdout_mask,
)
from lakesift.llm.models.char_cnn import CharCnn, Example
from lakesift.llm.models.optimizer import minimize
from lakesift.llm.texts import iter_text_blocks, iter_text_slices, sanitize_text

_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
# Each rule is (kind, pattern, minimum length of the last capture group). The reported span is the full match.
RULES = (
    ("assign", re.compile(_ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 8),
    ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    ("hex", re.compile(r"([0-9a-f]{32,})"), 32),
)
MODEL_KIND = "learned"
CONTEXT_BEFORE, CONTEXT_AFTER = 32, 12

# Group 1 captures the candidate: a long token with a digit or an inner uppercase letter, any assigned value, the
# password in a URL, or the value after a credential keyword.
_CANDIDATE_PATTERNS = (
    re.compile(
        r"(?a)(?<![\w+/.-])(?=[\w+/.-]{8})(?=[\w+/.-]*?(?:[0-9]|[a-z][A-Z]))([\w+/.-]+(?<!\.)={0,2})"
    ),
    re.compile(r"""[:=]>? *["'`]?([^\s"'`,;<>()]{6,})"""),
    re.compile(r"://[^\s/:@]*:([^\s/@]+)@"),
    re.compile(
        r"""(?ai)(?:pass(?:word|wd|phrase|code)|bearer)(?: is| was)? +["'`]?([^\s"'`,;]{6,})"""
    ),
)
# A text that fails this prefilter cannot match any rule or candidate pattern.
_PREFILTER_PATTERN = r"[0-9:=]|[a-z][A-Z]|[a-f]{32}|AKIA|(?i:pass[wpc]|bearer)"

_MAX_EXAMPLE_LENGTH = 1024
_TRAINING_BATCH_SIZE = 48
_SCORING_BATCH_SIZE = 1024
_KIND_ORDER = {
    kind: i for i, kind in enumerate([*(rule[0] for rule in RULES), MODEL_KIND])
}
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)
_EXAMPLE_SCHEMA = pa.schema(
    {
        "before": pa.string(),
        "value": pa.string(),
        "after": pa.string(),
        "label": pa.bool_(),
    }
)


@dataclass(frozen=True)
class SecretModel:
    network: CharCnn
    calibration: Calibration

    def scan(self, texts: list[str]) -> list[list[tuple]]:
        """Return the secret spans in each text as (kind, start, end, score) tuples."""
        rule_spans = [list(_find_rule_spans(text)) for text in texts]
        candidates = (
            (row, span)
            for row, text in enumerate(texts)
            for span in find_candidate_spans(text)
        )
        model_spans = [[] for _ in texts]
        for batch in itertools.batched(candidates, _SCORING_BATCH_SIZE):
            margins = self.network.margins(
                [_extract_with_context(texts[row], *span) for row, span in batch]
            )
            for (row, span), score in zip(
                batch, self.calibration.probabilities(margins).tolist()
            ):
                if score >= self.calibration.threshold:
                    model_spans[row].append((MODEL_KIND, *span, score))
        return [_merge_spans(*spans) for spans in zip(rule_spans, model_spans)]


def train_secret_model(
    labelled_df: DataFrame,
    *,
    sample_rows: int = 20_000,
    min_recall: float = 0.98,
    steps: int = 600,
    seed: int = 0,
) -> SecretModel:
    """Train the network on rows of ``text`` and ``findings`` (the ``start`` and ``end`` of each true secret).

    A candidate is a positive example if it overlaps a finding, and negative otherwise. At most ``sample_rows``
    distinct examples of up to 1,024 characters are used, with a quarter held out for calibration. If either class
    has fewer than four examples, the model rejects all candidates.
    """
    texts_df = labelled_df.select(sanitize_text().alias("text"), "findings")
    sample = bounded_sample(
        texts_df.mapInArrow(_generate_examples, from_arrow_schema(_EXAMPLE_SCHEMA)),
        sample_rows,
        seed,
    )
    examples = [row[:3] for row in sample]
    labels = np.array([row.label for row in sample], bool)
    rng = np.random.default_rng(seed)
    network = CharCnn(rng)
    is_holdout = holdout_mask(labels)
    if is_holdout is None:
        return SecretModel(network, REJECT_ALL)
    train_indices = np.flatnonzero(~is_holdout)

    def compute_gradients():
        batch_indices = rng.choice(train_indices, _TRAINING_BATCH_SIZE)
        return network.gradients(
            [examples[i] for i in batch_indices], labels[batch_indices]
        )

    minimize(network.weights, compute_gradients, steps, learning_rate=0.015)
    holdout_batches = itertools.batched(
        itertools.compress(examples, is_holdout), _SCORING_BATCH_SIZE
    )
    margins = np.concatenate([network.margins(batch) for batch in holdout_batches])
    return SecretModel(
        network, Calibration.fit(margins, labels[is_holdout], min_recall)
    )


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add or replace the ``secrets`` column, an array of spans with ``kind``, ``start``, ``end`` and ``score``.

    Offsets are in code points and the end is exclusive. Spans are sorted by start, then by kind in ``RULES`` order.
    Rule matches are always kept and have a null score; a model span is added unless another span contains it. Null
    and empty texts have no spans. The result depends only on the text, so duplicate rows get the same spans.
    """

    def scan_block(texts: pa.Array) -> pa.Array:
        prefiltered = pc.if_else(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, ""
        )
        return pa.array(model.scan(prefiltered.to_pylist()), _SPANS_TYPE)

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def secret_spans(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [scan_block(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    return docs.withColumn("secrets", secret_spans(sanitize_text()))


def find_candidate_spans(text: str) -> list[tuple[int, int]]:
    return sorted(
        {
            match.span(1)
            for pattern in _CANDIDATE_PATTERNS
            for match in pattern.finditer(text)
        }
    )


def _find_rule_spans(text: str) -> Iterator[tuple]:
    for kind, pattern, min_length in RULES:
        yield from (
            (kind, *match.span(), None)
            for match in pattern.finditer(text)
            if len(match.groups()[-1]) >= min_length
        )


def _merge_spans(rule_spans: list[tuple], model_spans: list[tuple]) -> list[tuple]:
    merged, max_end = [], 0
    for kind, start, end, score in sorted(
        rule_spans + model_spans, key=lambda span: (span[1], -span[2])
    ):
        if kind != MODEL_KIND or end > max_end:
            merged.append((kind, start, end, score))
        max_end = max(max_end, end)
    return sorted(merged, key=lambda span: (span[1], _KIND_ORDER[span[0]]))


def _extract_with_context(text: str, start: int, end: int) -> Example:
    return (
        text[max(start - CONTEXT_BEFORE, 0) : start],
        text[start:end],
        text[end : end + CONTEXT_AFTER],
    )


def _generate_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        examples = []
        for text, findings in zip(
            block["text"].to_pylist(), block["findings"].to_pylist()
        ):
            spans = (
                (finding["start"], finding["end"])
                for finding in findings or ()
                if finding
            )
            spans = sorted(span for span in spans if None not in span)
            max_ends = [0, *itertools.accumulate((end for _, end in spans), max)]
            for start, end in find_candidate_spans(text):
                if end - start <= _MAX_EXAMPLE_LENGTH:
                    overlaps = max_ends[bisect.bisect_left(spans, (end,))] > start
                    examples.append(
                        dict(
                            zip(
                                _EXAMPLE_SCHEMA.names,
                                (*_extract_with_context(text, start, end), overlaps),
                            )
                        )
                    )
        yield pa.RecordBatch.from_pylist(examples, _EXAMPLE_SCHEMA)
