"""Document fingerprints as threshold-scaled sketches (FracMinHash; Irber et al., 2022).

A sketch keeps every shingle hash below a fixed fraction of the hash range, so it grows with its text and all texts
are sampled at the same rate. Unlike a fixed-size sketch, it can estimate containment between texts of very
different sizes, such as a paragraph and a book. Sketches merge by set union into source- or corpus-level sketches.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    array_union,
    arrow_udf,
    concat,
    count,
    explode,
    explode_outer,
    lit,
    sort_array,
    transform,
    try_divide,
    when,
)

from lakesift.llm.shingles import SHINGLE_WORDS, build_shingle_sets
from lakesift.llm.texts import lengths_to_offsets, iter_text_slices, sanitize_text
from lakesift.operators.joins import join_summary


@dataclass(frozen=True)
class ScaledSketcher:
    """Builds and compares sketches, which are sorted arrays of hashes.

    A sketch depends only on the words of its text, so duplicate rows get the same sketch and other columns are
    ignored. A text that is null or has no words gets an empty sketch. A text with no hash below the threshold
    keeps its minimum hash, so that unrelated short texts do not match. Comparing null sketches returns null.
    """

    fraction: float = 1 / 8
    width: int = SHINGLE_WORDS

    def __post_init__(self):
        if not 0 < self.fraction <= 1:
            raise ValueError("the fraction must be above 0 and at most 1")

    @property
    def largest_hash(self) -> int:
        return int(self.fraction * 2**63) - 1

    def sketch(self, text: Column | str) -> Column:
        width = self.width
        largest_hash = self.largest_hash

        def sketch_block(texts: pa.Array) -> pa.Array:
            shingle_sets = build_shingle_sets(texts, width)
            keep_mask = shingle_sets.hashes <= largest_hash
            keep_mask[
                lengths_to_offsets(shingle_sets.sizes)[:-1][shingle_sets.sizes > 0]
            ] = True
            return shingle_sets.where(keep_mask).to_arrow()

        @arrow_udf("array<bigint>")
        def scaled_sketch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    sketch_block(texts[row_slice])
                    for row_slice in iter_text_slices(texts)
                ]
            )

        return scaled_sketch(sanitize_text(text))

    def merge(self, left: Column | str, right: Column | str) -> Column:
        """Merge two sketches into the sketch of the union of their shingle sets."""
        union = sort_array(array_union(left, right))
        return F.filter(union, lambda value, i: (value <= self.largest_hash) | (i == 0))

    def resemblance(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity. Two empty sketches have a similarity of 1."""
        union_size = array_size(array_union(left, right))
        return when(union_size == 0, 1.0).otherwise(
            array_size(array_intersect(left, right)) / union_size
        )

    def containment(self, part: Column | str, whole: Column | str) -> Column:
        """Estimate the fraction of the shingles in ``part`` that occur in ``whole``; null if none were sampled."""
        sampled = self._sampled(part)
        return try_divide(
            array_size(array_intersect(sampled, whole)), array_size(sampled)
        )

    def pool(self, sketches_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Merge the ``sketch`` column per group. A pool is unbounded in size, so it has one row per ``hash``."""
        return sketches_df.select(
            *by, explode(self._sampled("sketch")).alias("hash")
        ).distinct()

    def containment_in_pool(
        self, sketches_df: DataFrame, pool_df: DataFrame
    ) -> DataFrame:
        """Estimate the ``containment`` of each ``doc_id`` in a pool, such as that of a benchmark or an earlier crawl.

        Rows that share an id are merged first.
        """
        hashes_df = sketches_df.select(
            "doc_id", explode_outer(self._sampled("sketch")).alias("hash")
        ).distinct()
        joined_df = join_summary(
            hashes_df,
            pool_df.select("hash", lit(1).alias("found")).distinct(),
            ["hash"],
            "left",
        )
        return joined_df.groupBy("doc_id").agg(
            try_divide(count("found"), count("hash")).alias("containment")
        )

    def _sampled(self, sketch: Column | str) -> Column:
        return F.filter(sketch, lambda value: value <= self.largest_hash)


def serialize_sketch(sketch: Column | str) -> Column:
    """Serialize a sketch as ``<size>:<comma-separated hex hashes>``, for stores without array support."""
    return concat(
        array_size(sketch).cast("string"),
        lit(":"),
        array_join(transform(sketch, F.hex), ","),
    )
