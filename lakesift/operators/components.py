"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges never
grows and long chains converge in a few iterations. Before each iteration, every partition contracts its edges
locally, which eliminates most of the iterations.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lakesift.functions.sql import aliased_columns
from lakesift.operators.joins import join_summary
from lakesift.storage.workspace import materialize

_MAX_BUFFERED_BATCHES = 400


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` with its ``component``, identified by its smallest node.

    Component roots (the smallest nodes) and isolated nodes are omitted.
    """
    parents_df = (
        edges_df.toDF("one", "other")
        .where("one != other")
        .selectExpr("greatest(one, other) AS node", "least(one, other) AS parent")
    )
    while True:
        parents_df = materialize(
            parents_df.hint("rebalance", "parent").mapInArrow(
                _collapse_partition, parents_df.schema
            )
        )
        if _is_star_forest(parents_df):
            return parents_df.withColumnRenamed("parent", "component").distinct()
        parents_df = _small_star(materialize(_large_star(parents_df)))


def find_local_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for each node in ``range(num_nodes)``, given an in-memory edge list."""
    roots = np.arange(num_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        src, dst = roots[src], roots[dst]
    return roots


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a parent has no other neighbour."""
    symmetric_df = edges_df.selectExpr(
        "stack(2, node, parent, parent, node) AS (node, neighbour)"
    )
    neighbours_df = symmetric_df.groupBy("node").agg(
        *aliased_columns(lowest="min(neighbour)", highest="max(neighbour)")
    )
    return neighbours_df.where("lowest < node AND lowest != highest").isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_parent_df = (
        edges_df.groupBy("node")
        .agg(*aliased_columns(smallest="min(parent)"))
        .withColumnRenamed("node", "parent")
    )
    joined_df = join_summary(edges_df, min_parent_df, ["parent"], "left")
    return joined_df.selectExpr(
        "node", "coalesce(smallest, parent) AS parent"
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_parent_df = edges_df.groupBy("node").agg(
        *aliased_columns(smallest="min(parent)")
    )
    joined_df = join_summary(edges_df, min_parent_df, ["node"])
    return joined_df.selectExpr(
        "IF(parent = smallest, node, parent) AS node", "smallest AS parent"
    ).distinct()


def _collapse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with stars rooted at the smallest node of each local component."""
    for buffered_batches in itertools.batched(batches, _MAX_BUFFERED_BATCHES):
        edges = pa.Table.from_batches(buffered_batches)
        nodes = (
            pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
            .unique()
            .sort()
        )
        roots = find_local_components(
            len(nodes),
            *(pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns),
        )
        leaves = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(leaves), nodes.take(roots[leaves])], schema=edges.schema
        )
