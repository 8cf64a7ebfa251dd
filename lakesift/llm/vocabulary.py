"""Byte-level BPE vocabulary loading and pre-token encoding."""

import base64
import heapq
import os
from array import array
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from lakesift.llm.texts import lengths_to_offsets, get_bytes_and_offsets

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
ID_BYTES = array("i").itemsize

_MAX_CACHED_PIECES = 300_000
_LONG_PIECE_BYTES = 256
# Delimits pre-tokens that are encoded in one call. Pre-tokens containing it are encoded individually.
_SEPARATOR = "\0"

Ranks = dict[bytes, int]


def load_ranks(path: str | os.PathLike | None = None) -> Ranks:
    """Load base64-encoded tokens and their ranks, defaulting to the 50k vocabulary in ``$TOKENIZER_DIR``.

    Only the driver reads the file. The ranks are serialized with the tasks.
    """
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


class PieceEncoder(dict):
    """Maps a pre-token to its token ids, packed as 32-bit integers, using a bounded cache."""

    def __init__(self, ranks: Ranks):
        super().__init__()
        self._ranks = ranks
        self._merger = self._token_bytes = None

    def encode(self, pieces: Iterable[str]) -> bytes:
        return b"".join(map(self.__getitem__, pieces))

    def encode_block(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-pre-token offsets for a batch. Duplicates are encoded once."""
        dict_array = pieces.dictionary_encode()
        distinct = dict_array.dictionary.cast(pa.string())
        is_long = pc.greater(pc.binary_length(distinct), _LONG_PIECE_BYTES)
        needs_fallback = pc.or_(is_long, pc.match_substring(distinct, _SEPARATOR))
        fallback_ids = pa.array(
            [self[piece] for piece in distinct.filter(needs_fallback).to_pylist()],
            pa.large_binary(),
        )
        packed_ids = pc.replace_with_mask(
            self._merge_together(pc.if_else(needs_fallback, "", distinct)),
            needs_fallback,
            fallback_ids,
        )
        data, offsets = get_bytes_and_offsets(packed_ids.take(dict_array.indices))
        return data.view(np.int32), offsets // ID_BYTES

    def count(self, pieces: Iterable[str]) -> int:
        return len(self.encode(pieces)) // ID_BYTES

    def __missing__(self, piece: str) -> bytes:
        if (
            len(piece_bytes := piece.encode()) > _LONG_PIECE_BYTES
            or _SEPARATOR in piece
        ):
            return array("i", merge_by_rank(piece_bytes, self._ranks)).tobytes()
        self._prepare()
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        ids = self[piece] = array("i", self._merger.encode_ordinary(piece)).tobytes()
        return ids

    def _merge_together(self, pieces: pa.Array) -> pa.Array:
        """Encode short pre-tokens to packed ids in one call, recovering their boundaries from token byte lengths."""
        self._prepare()
        delimited, _ = get_bytes_and_offsets(
            pc.binary_join_element_wise(pieces, "", _SEPARATOR)
        )
        ids = self._merger.encode_to_numpy(
            delimited.tobytes().decode(), disallowed_special=()
        ).astype(np.int32)
        offsets = (
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]),
                get_bytes_and_offsets(pieces)[1],
            )
            * ID_BYTES
        )
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(pieces),
            [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
        )

    def _prepare(self) -> None:
        """Lazily build the encoder and token length table, so tasks with empty partitions skip the cost."""
        if self._merger is None:
            piece_pattern = f"[^{_SEPARATOR}]+"
            self._merger = tiktoken.Encoding(
                "piece",
                pat_str=piece_pattern,
                mergeable_ranks=self._ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(self._merger.n_vocab, np.int32)
            self._token_bytes[list(self._ranks.values())] = list(map(len, self._ranks))


def merge_by_rank(piece: bytes, ranks: Ranks) -> list[int]:
    """Merge the lowest-ranked adjacent pair, leftmost first, until no merges remain, and return the token ids.

    A heap keeps this near-linear for pre-tokens of any length, such as a megabyte of text without a space.
    """
    size = len(piece)
    token_ends = array("i", range(1, size + 2))
    prev_starts = array("i", range(-1, size))
    merge_heap = []

    def push_candidate(start: int) -> None:
        if start >= 0 and token_ends[start] < size:
            end = token_ends[token_ends[start]]
            if (rank := ranks.get(piece[start:end])) is not None:
                heapq.heappush(merge_heap, rank * size + start)

    for start in range(size):
        push_candidate(start)
    while merge_heap:
        rank, start = divmod(heapq.heappop(merge_heap), size)
        middle = token_ends[start]
        if (
            start < middle < size
            and ranks.get(piece[start : token_ends[middle]]) == rank
        ):
            end = token_ends[middle]
            token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
            push_candidate(prev_starts[start])
            push_candidate(start)
    return [
        ranks[piece[start:end]] for start, end in enumerate(token_ends[:size]) if end
    ]
