"""Compute exact overlaps between related shingle sets using delta-encoded tiles.

A tile is a bounded-size partition of a family. Its base is the set of shingles found in a majority of members, and
each member is stored as a delta: the shingles added to or removed from the base. Only the base's overlaps are
computed from full sets. A member's overlap is derived by adding one for each added shingle in the other set and
subtracting one for each removed shingle in it, so the cost for near-duplicates scales with their differences
rather than their length.
"""

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_type

from lakesift.functions.sql import aliased_columns
from lakesift.llm.jaccard.threshold import Threshold
from lakesift.llm.key_filter import KeyBloomFilter
from lakesift.llm.shingles import build_shingle_sets
from lakesift.llm.texts import releasing, iter_text_blocks
from lakesift.operators.components import find_local_components
from lakesift.operators.joins import join_summary
from lakesift.storage.workspace import materialize

SETS_PER_TILE = 512

_SHINGLES_PER_TILE = 1 << 18
_COLUMNS_PER_BATCH = 2048
_ROWS_PER_BATCH = 1 << 16
_LINKS_SCHEMA = "node bigint, other_node bigint, overlap bigint"
_STORED_TILE_TYPE = pa.struct(
    {
        "nodes": pa.list_(pa.int64()),
        "sizes": pa.list_(pa.int64()),
        "base": pa.list_(pa.int64()),
        "changes": pa.list_(pa.int64()),
        "owners": pa.list_(pa.int32()),
        "signs": pa.list_(pa.int8()),
    }
)


class Tile(NamedTuple):
    """A group of shingle sets, delta-encoded against a shared ``base``.

    ``changes`` is sorted. For each change, ``owners`` holds the member's index and ``signs`` whether the shingle
    was added (1) or removed (-1).
    """

    nodes: np.ndarray
    sizes: np.ndarray
    base: np.ndarray
    changes: np.ndarray
    owners: np.ndarray
    signs: np.ndarray

    @classmethod
    def of(cls, nodes: np.ndarray, sizes: np.ndarray, shingles: np.ndarray) -> "Tile":
        owners = np.repeat(np.arange(len(nodes)), sizes)
        distinct, inverse, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_majority = 2 * counts > len(nodes)
        base = distinct[is_majority]
        in_base = is_majority[inverse]
        is_removed = np.ones((len(nodes), len(base)), bool)
        is_removed[owners[in_base], (np.cumsum(is_majority) - 1)[inverse[in_base]]] = (
            False
        )
        removed_owners, removed_indices = np.nonzero(is_removed)
        changes = np.concatenate([base[removed_indices], shingles[~in_base]])
        order = np.argsort(changes)
        owners = np.concatenate([removed_owners, owners[~in_base]])[order].astype(
            np.int32
        )
        return cls(
            nodes,
            sizes,
            base,
            changes[order],
            owners,
            np.where(order < len(removed_indices), -1, 1).astype(np.int8),
        )

    def overlaps(self, other: "Tile") -> np.ndarray:
        """Return the exact intersection sizes between this tile's members (rows) and ``other``'s (columns)."""
        base_overlaps = _isin_sorted(self.base, other.base).sum() + other._gain_within(
            self.base
        )
        overlaps = base_overlaps + self._gain_within(other.base)[:, None]
        changed_by_both = self._changed_by_both(other)
        for start in range(0, len(changed_by_both), _COLUMNS_PER_BATCH):
            shingles = changed_by_both[start : start + _COLUMNS_PER_BATCH]
            overlaps += (self._signs_of(shingles) @ other._signs_of(shingles).T).astype(
                np.int64
            )
        if other is self:
            np.fill_diagonal(overlaps, self.sizes)
        return overlaps

    def _gain_within(self, shingles: np.ndarray) -> np.ndarray:
        """Return each member's overlap with ``shingles`` minus the base's overlap with them."""
        return np.bincount(
            self.owners,
            self.signs * _isin_sorted(self.changes, shingles),
            len(self.nodes),
        ).astype(np.int64)

    def _changed_by_both(self, other: "Tile") -> np.ndarray:
        is_shared = (
            np.diff(self.changes, prepend=-1) == 0
            if other is self
            else _isin_sorted(self.changes, other.changes)
        )
        return np.unique(self.changes[is_shared])

    def _signs_of(self, shingles: np.ndarray) -> np.ndarray:
        span = np.arange(
            self.changes.searchsorted(shingles[0]),
            self.changes.searchsorted(shingles[-1], "right"),
        )
        matches = span[_isin_sorted(self.changes[span], shingles)]
        matrix = np.zeros((len(self.nodes), len(shingles)), np.float32)
        matrix[
            self.owners[matches], np.searchsorted(shingles, self.changes[matches])
        ] = self.signs[matches]
        return matrix


def assign_tiles(sets_df: DataFrame, sets_per_tile: int) -> DataFrame:
    """Add a ``tile`` column by hash-partitioning each family into enough tiles for its set and shingle counts."""
    tile_count_sql = (
        f"ceil(greatest(count(*) / {sets_per_tile}, sum(size) / {_SHINGLES_PER_TILE}))"
    )
    joined_df = join_summary(
        sets_df,
        sets_df.groupBy("family").agg(*aliased_columns(tiles=tile_count_sql)),
        ["family"],
    )
    return joined_df.withColumn(
        "tile", expr("xxhash64(family, pmod(digest, tiles))")
    ).drop("family", "tiles")


def build_tiles(texts_df: DataFrame, members_df: DataFrame, width: int) -> DataFrame:
    """Return each ``tile`` with its serialized form in ``stored``. ``texts_df`` must cover every member's set."""
    sets_df = texts_df.select("text").mapInArrow(
        functools.partial(_compute_shingle_sets, width),
        "digest bigint, size bigint, shingles array<bigint>",
    )
    member_sets_df = sets_df.dropDuplicates(["digest", "size"]).join(
        members_df, ["digest", "size"]
    )
    grouped_df = member_sets_df.groupBy("tile").agg(
        *aliased_columns(members="collect_list(struct(node, size, shingles))")
    )
    return grouped_df.mapInArrow(
        _serialize_tiles,
        f"tile bigint, stored {from_arrow_type(_STORED_TILE_TYPE).simpleString()}",
    )


def find_links_within_tiles(
    tiles_df: DataFrame, threshold: Threshold, *, spanning: bool
) -> DataFrame:
    """Return the similar pairs within each tile or, if ``spanning``, a spanning forest of the same components."""
    return tiles_df.select("stored").mapInArrow(
        functools.partial(_compare_tiles, threshold, spanning), _LINKS_SCHEMA
    )


def find_links_between_tiles(
    tiles_df: DataFrame, pairs_df: DataFrame, threshold: Threshold, *, spanning: bool
) -> DataFrame:
    """Like :func:`find_links_within_tiles`, but compare the sets of each ``tile`` with those of its ``other_tile``."""
    pairs_df = materialize(pairs_df)
    tiles_df = (
        KeyBloomFilter(pairs_df.selectExpr("explode(array(tile, other_tile)) AS tile"))
        .narrow(tiles_df)
        .hint("merge")
    )
    joined_df = pairs_df.join(tiles_df, "tile").join(
        tiles_df.toDF("other_tile", "other_stored"), "other_tile"
    )
    return joined_df.select("stored", "other_stored").mapInArrow(
        functools.partial(_compare_tiles, threshold, spanning), _LINKS_SCHEMA
    )


@releasing
def _compute_shingle_sets(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        sets = build_shingle_sets(block["text"], width).distinct()
        yield pa.record_batch(
            {"digest": sets.digests(), "size": sets.sizes, "shingles": sets.to_arrow()}
        )


@releasing
def _serialize_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        serialized = []
        for members in batch["members"]:
            nodes, sizes, sets = members.values.flatten()
            serialized.append(
                Tile.of(
                    nodes.to_numpy(), sizes.to_numpy(), sets.flatten().to_numpy()
                )._asdict()
            )
        yield pa.record_batch(
            {"tile": batch["tile"], "stored": pa.array(serialized, _STORED_TILE_TYPE)}
        )


@releasing
def _compare_tiles(
    threshold: Threshold, spanning: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffer, buffered_rows = [], 0
        for row_number, row in enumerate(zip(*batch.columns), 1):
            tiles = [
                Tile(*(field.values.to_numpy() for field in serialized.values()))
                for serialized in row
            ]
            buffer.append(_links(tiles[0], tiles[-1], threshold, spanning))
            buffered_rows += buffer[-1].shape[1]
            if buffered_rows >= _ROWS_PER_BATCH or row_number == len(batch):
                yield pa.record_batch(
                    list(np.hstack(buffer)), ["node", "other_node", "overlap"]
                )
                buffer, buffered_rows = [], 0


def _links(tile: Tile, other: Tile, threshold: Threshold, spanning: bool) -> np.ndarray:
    overlaps = tile.overlaps(other)
    is_similar = threshold.is_met(overlaps, tile.sizes[:, None] + other.sizes)
    rows, columns = np.nonzero(np.triu(is_similar, 1) if other is tile else is_similar)
    if not spanning:
        return np.stack(
            [tile.nodes[rows], other.nodes[columns], overlaps[rows, columns]]
        )
    nodes = tile.nodes if other is tile else np.concatenate([tile.nodes, other.nodes])
    roots = nodes[
        find_local_components(len(nodes), rows, columns + len(nodes) - len(other.nodes))
    ]
    return np.stack([nodes, roots, np.zeros_like(nodes)])[:, nodes != roots]


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
