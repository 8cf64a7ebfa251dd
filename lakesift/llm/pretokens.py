"""Split text into pre-tokens: contractions, words, numbers, symbols and whitespace.

There are two equivalent implementations. :data:`SPLIT_PATTERN` splits a single text lazily from any offset, which
suits re-splitting around chunk boundaries and edits. :class:`PreTokenizer` finds all boundaries in a block of texts
with a few vectorized operations.

Libraries support different Unicode versions, and a letter that only one of them recognizes shifts a boundary. Both
implementations therefore derive their letter, number and whitespace classes from ``tiktoken``, whose token ids they
must reproduce.
"""

import re
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken

from lakesift.llm.texts import get_bytes_and_offsets

# The pattern has no lookbehind, and the end of a pre-token depends on at most this many following characters.
LOOKAHEAD = 2
# A split that starts mid-text can only get a contraction wrong, so its boundaries are correct from this offset on.
SETTLING = 4

# Suffixes that follow the apostrophe in a contraction.
_CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")
_SYMBOL, _LETTER, _NUMBER, _WHITE = range(4)


def _decode_code_points(utf8: bytes) -> np.ndarray:
    return np.frombuffer(utf8.decode().encode("utf-32-le"), "<u4")


def _compute_char_class_ranges() -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode the character classes of all code points, returning each run's class and the run boundaries."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    characters = code_points.astype("<u4").tobytes().decode("utf-32-le")
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    classes = np.full(sys.maxunicode + 1, _SYMBOL, np.int8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_WHITE, r"\s"),
    ):
        class_filter = tiktoken.Encoding(
            "sieve", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        classes[
            _decode_code_points(bytes(class_filter.encode_ordinary(characters)))
        ] = char_class
    boundaries = np.flatnonzero(np.diff(classes, prepend=-1, append=-1))
    return classes[boundaries[:-1]], boundaries


_RUN_CLASSES, _RUN_EDGES = _compute_char_class_ranges()


def _build_split_pattern() -> re.Pattern:
    ranges = np.column_stack([_RUN_EDGES[:-1], _RUN_EDGES[1:] - 1])
    letter, number, whitespace = (
        "".join(
            rf"\U{low:08x}-\U{high:08x}"
            for low, high in ranges[_RUN_CLASSES == char_class]
        )
        for char_class in (_LETTER, _NUMBER, _WHITE)
    )
    return re.compile(
        f"'(?:{'|'.join(_CONTRACTION_SUFFIXES)})| ?[{letter}]+| ?[{number}]+| ?[^{whitespace}{letter}{number}]+"
        f"|[{whitespace}]+(?![^{whitespace}])|[{whitespace}]+"
    )


SPLIT_PATTERN = _build_split_pattern()


class PreTokenBatch(NamedTuple):
    """The pre-tokens of a batch of texts, flattened into one array.

    ``bounds`` holds the character offset of each pre-token, and ``firsts`` the index of each text's first
    pre-token. Both end with the total count.
    """

    values: pa.Array
    bounds: np.ndarray
    firsts: np.ndarray


class PreTokenizer:
    def __init__(self):
        self._classes = np.repeat(_RUN_CLASSES, np.diff(_RUN_EDGES))

    def split(self, texts: pa.Array) -> PreTokenBatch:
        """Split each text as :data:`SPLIT_PATTERN` would. The pre-tokens share the input's data buffer."""
        data, offsets = get_bytes_and_offsets(texts)
        byte_offsets = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
        text_offsets = np.searchsorted(byte_offsets, offsets)
        code_points = _decode_code_points(data.tobytes())
        is_start = self._run_starts(code_points, text_offsets)
        _adjust_contraction_boundaries(is_start, code_points, text_offsets)
        bounds = np.flatnonzero(is_start)
        buffers = pa.py_buffer(byte_offsets[bounds]), pa.py_buffer(data)
        values = pa.LargeStringArray.from_buffers(len(bounds) - 1, *buffers)
        return PreTokenBatch(values, bounds, np.searchsorted(bounds, text_offsets))

    def _run_starts(
        self, code_points: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the positions where a text starts or the character class changes.

        The last whitespace character before a run is split off, and becomes part of that run if it is a space.
        """
        classes = self._classes.take(code_points)
        is_start = np.zeros(len(code_points) + 1, bool)
        is_start[text_offsets] = True
        class_changes = (classes[:-1] != classes[1:]) & ~is_start[1:-1]
        is_start[1:-1] |= class_changes & (code_points[:-1] != ord(" "))
        is_start[:-2] |= class_changes & (classes[:-1] == _WHITE)
        return is_start


def _adjust_contraction_boundaries(
    is_start: np.ndarray, code_points: np.ndarray, text_offsets: np.ndarray
) -> None:
    """Move the boundary after each contraction's apostrophe to the end of the contraction, in place."""
    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    remaining_chars = (
        text_offsets[np.searchsorted(text_offsets, apostrophes, "right")] - apostrophes
    )
    for suffix in _CONTRACTION_SUFFIXES:
        positions = apostrophes[remaining_chars > len(suffix)]
        for offset, letter in enumerate(suffix, 1):
            positions = positions[code_points[positions + offset] == ord(letter)]
        is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True
