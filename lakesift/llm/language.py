"""Language identification with a byte-level bidirectional recurrent network.

Each text is split into windows, the network classifies every byte of every window, and the document's
probabilities are mean-pooled over its letter bytes. Windows are batched across documents, so very long texts cost
the same per byte as short ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    desc,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
)

from lakesift.llm.models.gru import PADDING, ByteGru
from lakesift.llm.models.optimizer import minimize
from lakesift.llm.texts import (
    expand_ranges,
    get_bytes_and_offsets,
    releasing,
    sanitize_text,
)

UNDETERMINED = "und"
WINDOW_BYTES = 64

_EXCERPT_CHARS = 512
_EMBEDDING_SIZE = 8
_TRAINING_WINDOWS = 96
_SCORING_WINDOWS = 1024
# Pool over ASCII letters and all bytes of multi-byte characters; digits, spaces and symbols carry little signal.
_POOLING_WEIGHT = np.array(
    [byte > 127 or chr(byte).isalpha() for byte in range(PADDING)] + [False], np.float32
)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteGru

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a (texts, languages) probability matrix. Texts without letter bytes get a row of zeros."""
        data, offsets = get_bytes_and_offsets(texts)
        window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = offsets[text_indices] + WINDOW_BYTES * expand_ranges(0, window_counts)
        pooled = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), _SCORING_WINDOWS):
            batch = slice(batch_start, batch_start + _SCORING_WINDOWS)
            windows = _extract_byte_windows(
                data, starts[batch], offsets[text_indices[batch] + 1]
            )
            byte_probs = self.network.probabilities(windows)
            np.add.at(
                pooled,
                text_indices[batch],
                np.einsum("plw,pw->lw", byte_probs, _POOLING_WEIGHT[windows]).T,
            )
        return pooled / np.maximum(pooled.sum(axis=1, keepdims=True), 1e-30)


def train_language_model(
    labelled_df: DataFrame,
    *,
    sample_rows: int = 8000,
    hidden_size: int = 12,
    steps: int = 250,
    seed: int = 0
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``sample_rows`` rows, sampled evenly across languages.

    Each sampled row contributes an excerpt at a hash-derived offset, so training is deterministic regardless of
    partitioning. Rows without a label or without letters are ignored, and duplicate rows count once. If there is
    no usable training data, the returned model has no languages.
    """
    examples = _sample_excerpts(
        labelled_df.where(col("lang").isNotNull()), sample_rows, seed
    )
    languages = sorted({example.lang for example in examples})
    rng = np.random.default_rng(seed)
    network = ByteGru(len(languages), hidden_size, _EMBEDDING_SIZE, rng)
    if len(languages) > 1:
        data, offsets = get_bytes_and_offsets(
            pa.array([example.excerpt for example in examples])
        )
        labels = np.array([languages.index(example.lang) for example in examples])
        sampling_probs = 1 / (len(languages) * np.bincount(labels)[labels])

        def compute_gradients():
            batch_indices = rng.choice(len(labels), _TRAINING_WINDOWS, p=sampling_probs)
            starts = offsets[batch_indices]
            ends = offsets[batch_indices + 1]
            starts = rng.integers(
                starts, np.maximum(starts + 1, ends - WINDOW_BYTES // 8)
            )
            return network.gradients(
                _extract_byte_windows(data, starts, ends), labels[batch_indices]
            )

        minimize(network.weights, compute_gradients, steps, learning_rate=0.03)
    return LanguageModel(tuple(languages), network)


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its pooled probability ``score``, replacing any existing columns with those names.

    Predictions depend only on the text, so duplicate rows get the same result. Ties go to the first language in
    the model. Texts that are null or have no letters get ``und`` and 0, as do all texts if the model has no
    languages.
    """
    prediction = _predict_language(model)
    return docs_df.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs_df: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language scores at least ``min_score``.

    Texts without letters are always dropped. A model with no languages cannot score the rest, so they are kept.
    """
    with_letters_df = docs_df.where(_has_letter())
    return (
        with_letters_df.where(_predict_language(model)["score"] >= min_score)
        if model.languages
        else with_letters_df
    )


def _predict_language(model: LanguageModel) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))

    @arrow_udf("language string, score double")
    @releasing
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages = pa.array([*model.languages, UNDETERMINED])
        for texts in batches:
            probs = model.probabilities(texts)
            scores = probs.max(axis=1)
            language_indices = np.where(
                scores > 0, probs.argmax(axis=1), len(model.languages)
            )
            yield pa.StructArray.from_arrays(
                [languages.take(language_indices), pa.array(scores)],
                ["language", "score"],
            )

    return predict_udf(when(_has_letter(), sanitize_text()).otherwise(""))


def _has_letter() -> Column:
    return col("text").cast("string").rlike(r"\p{L}")


def _extract_byte_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(PADDING)
    )


def _sample_excerpts(labelled_df: DataFrame, max_rows: int, seed: int) -> list[Row]:
    labelled_df = labelled_df.select("doc_id", "text", col("lang").cast("string"))
    lang_counts = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(max_rows)
        .collect()
    )
    if not lang_counts:
        return []
    fractions = create_map(
        *(
            lit(value)
            for lang, count in lang_counts
            for value in (lang, max_rows / len(lang_counts) / count)
        )
    )
    sample_hash = pmod(xxhash64(lit(seed), "doc_id", "text"), lit(1 << 40))
    start = 1 + pmod(
        sample_hash, greatest(length("text") - _EXCERPT_CHARS + 1, lit(1))
    ).cast("int")
    sampled_df = labelled_df.where(
        (sample_hash < try_element_at(fractions, col("lang")) * (1 << 40))
        & _has_letter()
    )
    excerpt = substring(sanitize_text(), start, _EXCERPT_CHARS)
    excerpts_df = sampled_df.select(
        sample_hash.alias("draw"), "lang", excerpt.alias("excerpt")
    )
    return (
        excerpts_df.distinct().orderBy(*excerpts_df.columns).limit(max_rows).collect()
    )
