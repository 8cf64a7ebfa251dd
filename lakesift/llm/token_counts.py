"""Incremental token counts that are updated after edits without re-encoding the whole document.

Each document has a segment tree whose leaves are runs of pre-tokens and whose nodes store character and token
sums. An edit finds the leaf just before it, re-splits and re-encodes from there until a pre-token boundary
realigns with the end of an existing leaf, and updates the ancestors of the replaced leaves. Trees are ordinary
columns, so they are stored with the corpus and later edits need no shuffle.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from lakesift.llm.pretokens import LOOKAHEAD, SPLIT_PATTERN, PreTokenBatch, PreTokenizer
from lakesift.llm.texts import (
    expand_ranges,
    build_list_array,
    lengths_to_offsets,
    releasing,
    iter_text_slices,
    sanitize_text,
)
from lakesift.llm.vocabulary import PieceEncoder, Ranks

LEAF_PIECES = 32
# Leaves are split when insertions grow them beyond this multiple of LEAF_PIECES.
_SLACK = 4

_COUNT_TREE_TYPE = pa.struct(
    {"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())}
)
_EDIT_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "count_tree": _COUNT_TREE_TYPE, "reencoded_chars": pa.int64()}
)


@dataclass
class CountTree:
    """Segment tree in heap order: node 1 is the root, node n has children 2n and 2n + 1, the second half are leaves."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def of_text(cls, text: str, encoder: PieceEncoder) -> "CountTree":
        pieces = SPLIT_PATTERN.findall(text)
        return cls(
            *map(
                _build_sum_tree,
                _compute_leaf_counts(pieces, len(pieces) // LEAF_PIECES + 1, encoder),
            )
        )

    def follow(
        self, edited_text: str, start: int, end: int, encoder: PieceEncoder
    ) -> int:
        """Update the tree after characters ``start`` to ``end`` were replaced. Return the re-encoded character count."""
        length_delta = len(edited_text) - self.chars[1]
        first, leaf_start = self._leaf_at(max(start - LOOKAHEAD, 0))
        last = first
        last_end = leaf_start + self.chars[first]
        pieces = []
        for piece in SPLIT_PATTERN.finditer(edited_text, leaf_start):
            pieces.append(piece[0])
            while last_end < end or last_end + length_delta < piece.end():
                last += 1
                last_end += self.chars[last]
            if last_end + length_delta == piece.end():
                break
        else:
            last = len(self.chars) - 1
        self._replace(first, last + 1, pieces, encoder)
        return sum(map(len, pieces))

    def _leaf_at(self, offset: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at ``offset``."""
        node, node_start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if offset >= node_start + self.chars[node]:
                node_start += self.chars[node]
                node += 1
        return node, node_start

    def _replace(
        self, first: int, stop: int, pieces: list[str], encoder: PieceEncoder
    ) -> None:
        fits_in_place = len(pieces) <= _SLACK * LEAF_PIECES * (stop - first)
        leaves = _compute_leaf_counts(
            pieces,
            stop - first if fits_in_place else len(pieces) // LEAF_PIECES,
            encoder,
        )
        for sums, values in zip((self.chars, self.tokens), leaves):
            if not fits_in_place:
                sums[:] = _build_sum_tree(
                    [
                        value
                        for value in sums[len(sums) // 2 : first] + values + sums[stop:]
                        if value
                    ]
                )
                continue
            sums[first:stop] = values
            low, high = first // 2, (stop - 1) // 2
            while low:
                sums[low : high + 1] = [
                    sums[2 * node] + sums[2 * node + 1] for node in range(low, high + 1)
                ]
                low, high = low // 2, high // 2


def count_tokens(docs_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Add ``count_tree`` and ``n_tokens`` to every row, replacing existing columns with those names.

    Rows are counted independently, so ids and duplicates do not matter. Null and empty texts have zero tokens.
    """

    @arrow_udf(from_arrow_type(_COUNT_TREE_TYPE))
    @releasing
    def count_tree_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pretokenizer = PreTokenizer()
        encoder = PieceEncoder(ranks)
        for texts in batches:
            yield from (
                _build_count_trees(pretokenizer.split(texts[chunk]), encoder)
                for chunk in iter_text_slices(texts)
            )

    return _with_token_count(
        docs_df.withColumn("count_tree", count_tree_udf(sanitize_text()))
    )


def apply_edits(counted_df: DataFrame, edits: Column | str, ranks: Ranks) -> DataFrame:
    """Apply edits to ``text``, update the existing ``count_tree`` and ``n_tokens``, and add ``reencoded_chars``.

    ``edits`` is an array of structs with ``start``, ``deleted`` (both in code points) and ``inserted``. Edits are
    applied sequentially in array order, including ties and duplicates. Ranges are clipped to the text. A null
    array or an edit with a null start is a no-op; a null ``deleted`` or ``inserted`` deletes or inserts nothing.
    """

    @arrow_udf(from_arrow_type(_EDIT_RESULT_TYPE))
    @releasing
    def apply_edits_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = PieceEncoder(ranks)
        for texts, trees, edit_lists in batches:
            for chunk in iter_text_slices(texts):
                rows = zip(
                    texts[chunk].to_pylist(),
                    _deserialize_trees(trees[chunk]),
                    edit_lists[chunk].to_pylist(),
                )
                yield pa.array(
                    [_apply_document_edits(encoder, *row) for row in rows],
                    _EDIT_RESULT_TYPE,
                )

    edit_result = apply_edits_udf(sanitize_text(), "count_tree", edits)
    return _with_token_count(
        counted_df.withColumns(
            {field.name: edit_result[field.name] for field in _EDIT_RESULT_TYPE}
        )
    )


def _build_count_trees(pieces: PreTokenBatch, encoder: PieceEncoder) -> pa.Array:
    """Build the trees for a batch of texts. A node spans a run of pre-tokens, so its sums are offset differences."""
    _, token_offsets = encoder.encode_block(pieces.values)
    counts = np.diff(pieces.firsts)
    capacities = 1 << _bit_lengths(counts // LEAF_PIECES)
    nodes = expand_ranges(0, 2 * capacities)
    first, count, capacity = (
        np.repeat(values, 2 * capacities)
        for values in (pieces.firsts[:-1], counts, capacities)
    )
    subtree_leaves = 2 * capacity >> _bit_lengths(np.maximum(nodes, 1))
    start, stop = (
        first + np.clip((boundary * subtree_leaves - capacity) * LEAF_PIECES, 0, count)
        for boundary in (nodes, nodes + 1)
    )
    sums = (
        (offsets[stop] - offsets[start]).astype(np.int32)
        for offsets in (pieces.bounds, token_offsets)
    )
    return pa.StructArray.from_arrays(
        [build_list_array(values, 2 * capacities) for values in sums],
        fields=list(_COUNT_TREE_TYPE),
    )


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


def _deserialize_trees(trees: pa.Array) -> Iterator[CountTree | None]:
    def iter_lists(sums: pa.Array) -> Iterator[list[int]]:
        values = sums.flatten().to_numpy()
        offsets = lengths_to_offsets(sums.value_lengths().fill_null(0).to_numpy())
        return (
            values[start:stop].tolist()
            for start, stop in itertools.pairwise(offsets.tolist())
        )

    return (
        CountTree(chars, tokens) if chars else None
        for chars, tokens in zip(*map(iter_lists, trees.flatten()))
    )


def _apply_document_edits(
    encoder: PieceEncoder,
    text: str,
    tree: CountTree | None,
    edits: list[dict | None] | None,
) -> dict:
    tree = tree or CountTree.of_text(text, encoder)
    if tree.chars[1] != len(text):
        raise ValueError("a text has changed since it was counted")
    reencoded_chars = 0
    for edit in edits or ():
        if edit and edit["start"] is not None:
            start = min(max(edit["start"], 0), len(text))
            end = min(start + max(edit["deleted"] or 0, 0), len(text))
            text = text[:start] + (edit["inserted"] or "") + text[end:]
            reencoded_chars += tree.follow(text, start, end, encoder)
    return {"text": text, "count_tree": vars(tree), "reencoded_chars": reencoded_chars}


def _with_token_count(df: DataFrame) -> DataFrame:
    return df.withColumn("n_tokens", col("count_tree.tokens")[1].cast("bigint"))


def _compute_leaf_counts(
    pieces: list[str], count: int, encoder: PieceEncoder
) -> tuple[list[int], list[int]]:
    """Split the pre-tokens into ``count`` roughly equal runs and return their character and token counts."""
    runs = [
        pieces[len(pieces) * leaf // count : len(pieces) * (leaf + 1) // count]
        for leaf in range(count)
    ]
    return [sum(map(len, run)) for run in runs], [encoder.count(run) for run in runs]


def _build_sum_tree(leaves: list[int]) -> list[int]:
    capacity = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = [0] * capacity + leaves + [0] * (capacity - len(leaves))
    for node in range(capacity - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums
