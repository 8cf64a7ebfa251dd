"""Exact clustering of sets by Jaccard similarity, without enumerating the pairs inside large clusters.

Three optimizations keep the cost near-linear in the number of sets:

* Identical sets are deduplicated and weighted by their count.
* Sets with the same size and the same *common* items form an equivalence class. Similarity on common items alone
  is evaluated once per pair of classes, so a thousand variants that each add a unique item to the same base set
  cost a single comparison.
* Any other similar pair must share a *rare* item, which by definition appears in few sets.

Both remaining joins use prefix filtering (Chaudhuri et al., ICDE 2006): with items sorted rarest first, two similar
sets must share an item in their prefixes. The classes containing a common item are split into tiles, and each pair
of tiles is compared as binary matrices. A pair of classes is counted only under its first shared item, and each
comparison emits at most one row per class, so the full pair list is never materialized.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakesift.functions.sql import aliased_columns
from lakesift.operators.components import connected_components, find_local_components
from lakesift.operators.joins import join_summary
from lakesift.storage.workspace import materialize

RARE_ITEM_MAX_FREQUENCY = 32

_CLASSES_PER_TILE = 1000
_ITEMS_AT_ONCE = 2048


def group_similar_sets(
    members_df: DataFrame,
    threshold_pct: int,
    max_rare_frequency: int = RARE_ITEM_MAX_FREQUENCY,
) -> DataFrame:
    """Add ``close_members`` and ``family`` to rows that have a string ``member_id`` and distinct ``items``.

    Two members are similar if their Jaccard similarity is at least ``threshold_pct`` percent; a member with no items
    matches nothing. ``family`` is an opaque label for the member's connected component in the similarity graph.
    ``max_rare_frequency`` only balances the work between the two joins and never changes the result.
    """
    members_df = materialize(
        members_df.selectExpr(
            "*",
            "IF(array_size(items) > 0, md5(to_json(sort_array(items))), member_id) AS set_id",
        )
    )
    sets_df = materialize(_build_distinct_sets(members_df, max_rare_frequency))
    edges_df = materialize(
        _build_class_edges(sets_df, threshold_pct).union(
            _build_rare_item_edges(sets_df, threshold_pct)
        )
    )
    neighbour_weights_df = edges_df.groupBy("node").agg(
        *aliased_columns(close="sum(other_weight)")
    )
    sets_df = (
        sets_df.join(
            neighbour_weights_df.toDF("set_id", "close_by_rare_items"), "set_id", "left"
        )
        .transform(
            join_summary,
            neighbour_weights_df.toDF("class_id", "close_by_class"),
            ["class_id"],
            "left",
        )
        .selectExpr(
            "*",
            f"{_meets_jaccard_threshold('array_size(common)', 'size', 'size', threshold_pct)} AS class_counts_self",
        )
    )
    memberships_df = sets_df.where("close_by_class IS NOT NULL").select(
        "set_id", "class_id"
    )
    components_df = connected_components(
        edges_df.select("node", "other").union(memberships_df)
    )
    set_summary_df = sets_df.join(
        components_df.withColumnRenamed("node", "set_id"), "set_id", "left"
    ).selectExpr(
        "set_id",
        "component",
        "coalesce(close_by_class, 0) + coalesce(close_by_rare_items, 0) + IF(class_counts_self, 0, weight) AS close",
    )
    return (
        join_summary(members_df, set_summary_df, ["set_id"], "left")
        .selectExpr(
            "*",
            "coalesce(close - 1, 0) AS close_members",
            "coalesce(component, set_id) AS family",
        )
        .drop("set_id", "component", "close")
    )


def _build_distinct_sets(members_df: DataFrame, max_rare_frequency: int) -> DataFrame:
    """Return each distinct set with its weight, its rare and common items (rarest first) and its class id."""
    weighted_df = members_df.groupBy("set_id").agg(
        *aliased_columns(weight="count(*)", items="min(items)")
    )
    exploded_df = weighted_df.selectExpr("set_id", "weight", "explode(items) AS item")
    frequencies_df = exploded_df.groupBy("item").agg(
        *aliased_columns(holders="count(*)")
    )
    return (
        join_summary(exploded_df, frequencies_df, ["item"])
        .groupBy("set_id", "weight")
        .agg(*aliased_columns(ranked="sort_array(collect_list(struct(holders, item)))"))
        .selectExpr(
            "set_id",
            "weight",
            "array_size(ranked) AS size",
            f"filter(ranked, entry -> entry.holders <= {max_rare_frequency}).item AS rare",
            f"filter(ranked, entry -> entry.holders > {max_rare_frequency}).item AS common",
        )
        .selectExpr(
            "*", "concat('class-', md5(to_json(struct(size, common)))) AS class_id"
        )
    )


def _build_class_edges(sets_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Build spanning edges over the classes that are similar on common items alone, including self-matches.

    Summing ``other_weight`` over a class's rows gives the total weight of the classes similar to it.
    """
    classes_df = sets_df.groupBy("class_id", "size", "common").agg(
        *aliased_columns(weight="sum(weight)")
    )
    common_prefix_length = (
        f"greatest({_prefix_length(threshold_pct)} - (size - array_size(common)), 0)"
    )
    prefix_index_df = classes_df.selectExpr(
        "*", f"posexplode(slice(common, 1, {common_prefix_length})) AS (place, item)"
    )
    tile_counts_df = prefix_index_df.groupBy("item").agg(
        *aliased_columns(tiles=f"count(*) DIV {_CLASSES_PER_TILE} + 1")
    )
    tile_pair_keys = ["item", "low_tile", "high_tile"]
    return (
        join_summary(prefix_index_df, tile_counts_df, ["item"])
        .selectExpr(
            "*",
            "pmod(xxhash64(class_id), tiles) AS tile",
            "explode(sequence(0, tiles - 1)) AS met_tile",
        )
        .selectExpr(
            "*",
            "least(tile, met_tile) AS low_tile",
            "greatest(tile, met_tile) AS high_tile",
        )
        .repartition(
            int(sets_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *tile_pair_keys,
        )
        .groupBy(*tile_pair_keys)
        .applyInArrow(
            lambda tile_pair: _compare_tiles(tile_pair, threshold_pct),
            "node string, other string, other_weight bigint",
        )
    )


def _compare_tiles(classes: pa.Table, threshold_pct: int) -> pa.Table:
    sizes, weights, positions, tiles = (
        classes[name].to_numpy() for name in ("size", "weight", "place", "tile")
    )
    left, right = (
        np.flatnonzero(tiles == classes[name][0].as_py())
        for name in ("low_tile", "high_tile")
    )
    common = classes["common"].combine_chunks()
    items = common.flatten().dictionary_encode().indices.to_numpy()
    class_indices = common.value_parent_indices().to_numpy()
    is_earlier = (
        np.arange(len(items)) - np.searchsorted(class_indices, class_indices)
        < positions[class_indices]
    )

    def count_overlap(item_mask: np.ndarray | bool) -> np.ndarray:
        counts = np.zeros((len(left), len(right)), np.int32)
        for chunk_start in range(0, items.max() + 1, _ITEMS_AT_ONCE):
            in_chunk = (
                item_mask
                & (items >= chunk_start)
                & (items < chunk_start + _ITEMS_AT_ONCE)
            )
            incidence = np.zeros(
                (len(classes), min(items.max() + 1 - chunk_start, _ITEMS_AT_ONCE)),
                np.float32,
            )
            incidence[class_indices[in_chunk], items[in_chunk] - chunk_start] = 1
            counts += (incidence[left] @ incidence[right].T).astype(np.int32)
        return counts

    is_match = (
        (100 + threshold_pct) * count_overlap(True)
        >= threshold_pct * (sizes[left, None] + sizes[right])
    ) & (count_overlap(is_earlier) == 0)
    match_weights = np.zeros(len(classes), np.int64)
    match_weights[left], match_weights[right] = (
        is_match @ weights[right],
        weights[left] @ is_match,
    )
    rows, columns = np.nonzero(is_match)
    roots = find_local_components(len(classes), left[rows], right[columns])
    class_ids = classes["class_id"]
    return pa.table(
        {
            "node": class_ids,
            "other": class_ids.take(roots),
            "other_weight": match_weights,
        }
    ).filter(match_weights > 0)


def _build_rare_item_edges(sets_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Return ordered pairs of sets that meet the threshold only when rare items are counted."""
    prefix_index_df = sets_df.selectExpr(
        "*",
        "set_id AS node",
        f"explode(slice(rare, 1, {_prefix_length(threshold_pct)})) AS item",
    )
    similar_on_common = _meets_jaccard_threshold(
        _intersection_size("common"), "a.size", "b.size", threshold_pct
    )
    similar_on_all = _meets_jaccard_threshold(
        f"({_intersection_size('common')} + {_intersection_size('rare')})",
        "a.size",
        "b.size",
        threshold_pct,
    )
    join_condition = f"a.item = b.item AND a.node != b.node AND {similar_on_all} AND NOT {similar_on_common}"
    pairs_df = prefix_index_df.alias("a").join(
        prefix_index_df.hint("merge").alias("b"), expr(join_condition)
    )
    return pairs_df.selectExpr(
        "a.node", "b.node AS other", "b.weight AS other_weight"
    ).distinct()


def _intersection_size(items_col: str) -> str:
    return f"array_size(array_intersect(a.{items_col}, b.{items_col}))"


def _meets_jaccard_threshold(
    overlap: str, left_size: str, right_size: str, threshold_pct: int
) -> str:
    return f"(100L * {overlap} >= {threshold_pct}L * ({left_size} + {right_size} - {overlap}))"


def _prefix_length(threshold_pct: int) -> str:
    return f"int(size - ({threshold_pct}L * size + 99) DIV 100 + 1)"
