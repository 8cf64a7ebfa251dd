"""Vectorized computation of hashed word shingle sets for a block of texts.

Texts are split into words on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle width yields
one shingle containing all its words, and a text with no words yields none. Each shingle is stored as a 63-bit hash.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakesift.llm.texts import (
    expand_ranges,
    build_list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    iter_text_slices,
)

SHINGLE_WORDS = 5

_SLICE_BYTES = 256 << 10
# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class ShingleSets(NamedTuple):
    """Shingle sets concatenated in ``hashes``, each sorted in ascending order."""

    hashes: np.ndarray
    sizes: np.ndarray

    def digests(self) -> np.ndarray:
        """Return a hash of each set. The digest and size together identify a set."""
        return np.diff(
            lengths_to_offsets(_mix_bits(self.hashes.astype(np.uint64)).view(np.int64))[
                lengths_to_offsets(self.sizes)
            ]
        )

    def distinct(self) -> "ShingleSets":
        _, unique_indices = np.unique(
            np.column_stack([self.digests(), self.sizes]), axis=0, return_index=True
        )
        sizes = self.sizes[unique_indices]
        return ShingleSets(
            self.hashes[
                expand_ranges(lengths_to_offsets(self.sizes)[unique_indices], sizes)
            ],
            sizes,
        )

    def where(self, mask: np.ndarray) -> "ShingleSets":
        return ShingleSets(
            self.hashes[mask],
            np.diff(lengths_to_offsets(mask)[lengths_to_offsets(self.sizes)]),
        )

    def to_arrow(self) -> pa.ListArray:
        return build_list_array(self.hashes, self.sizes)


def build_shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> ShingleSets:
    """Build the shingle sets of one or more texts, hashing in slices so intermediate arrays fit in the CPU cache."""
    slice_sets = (
        _shingle_slice(texts[row_slice], width)
        for row_slice in iter_text_slices(texts, _SLICE_BYTES)
    )
    return ShingleSets(*map(np.concatenate, zip(*slice_sets)))


def _shingle_slice(texts: pa.Array, width: int) -> ShingleSets:
    word_hashes, word_counts = _hash_words(texts)
    # Zero-pad each text so that shingles never cross into the next text and a short text still fills one shingle.
    starts = lengths_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[expand_ranges(starts[:-1], word_counts)] = word_hashes
    window_hashes = np.zeros(starts[-1], np.uint64)
    for i in range(width):
        window_hashes *= _STEP
        window_hashes += padded[i : i + len(window_hashes)]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes = (
        _mix_bits(window_hashes[expand_ranges(starts[:-1], shingle_counts)]) >> 1
    ).view(np.int64)

    offsets = lengths_to_offsets(shingle_counts)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = np.diff(hashes, prepend=-1) != 0
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    return ShingleSets(hashes, shingle_counts).where(is_first_occurrence)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word, computed in 8-byte chunks, and the word count of each text."""
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(
            pc.ascii_lower(texts.cast(pa.string())), "", " " * 8
        )
    )
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    word_counts = np.diff(np.searchsorted(starts, offsets))
    if not len(starts):
        return np.zeros(0, np.uint64), word_counts
    chunk_counts = (ends - starts + 7) >> 3
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * expand_ranges(0, chunk_counts)
    remaining = (np.repeat(ends, chunk_counts) - chunk_starts).view(np.uint64)
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=1)[chunk_starts] << 8 * (
        8 - np.minimum(remaining, 8)
    )
    chunk_hashes = _mix_bits(_mix_bits(chunks) + remaining * _STEP)
    return (
        np.diff(
            lengths_to_offsets(chunk_hashes.view(np.int64))[
                lengths_to_offsets(chunk_counts)
            ]
        ).view(np.uint64),
        word_counts,
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place, so that every output bit depends on every input bit."""
    values ^= values >> 30
    values *= _FIRST_MIX
    values ^= values >> 27
    values *= _SECOND_MIX
    values ^= values >> 31
    return values
