"""Histogram-based gradient-boosted decision trees, with inference as a Spark SQL expression."""

import json
from typing import NamedTuple

import numpy as np

from lakesift.functions.sql import literal
from lakesift.llm.models.optimizer import sigmoid

_BINS = 32
_L2_REGULARIZATION = 1.0


class BoostedTrees(NamedTuple):
    """An ensemble of complete binary trees, stored one per row in heap order.

    Node n routes values above its split threshold (``cuts``) to node 2n + 1, and all others to node 2n.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        trees: int,
        depth: int,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit trees sequentially, each taking one Newton step on the logistic loss of the ensemble so far."""
        bin_edges = np.quantile(
            inputs, np.linspace(0, 1, _BINS), axis=0, method="nearest"
        ).T
        bins = np.column_stack(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(bin_edges, inputs.T)
            ]
        )
        model = cls(
            np.zeros((trees, 1 << depth), int),
            np.zeros((trees, 1 << depth)),
            np.zeros((trees, 1 << depth)),
        )
        margins = np.zeros(len(labels))
        rows = np.arange(len(labels))
        for features, cuts, leaves in zip(*model):
            probs = sigmoid(margins)
            residuals, hessians, nodes = (
                labels - probs,
                probs * (1 - probs),
                np.zeros(len(labels), int),
            )
            for num_nodes in 1 << np.arange(depth):
                feature, split_bin = _best_splits(
                    bins, nodes, num_nodes, residuals, hessians
                )
                features[num_nodes : 2 * num_nodes], cuts[num_nodes : 2 * num_nodes] = (
                    feature,
                    bin_edges[feature, split_bin],
                )
                nodes = 2 * nodes + (bins[rows, feature[nodes]] > split_bin[nodes])
            residual_sums, hessian_sums = (
                np.bincount(nodes, values, len(leaves))
                for values in (residuals, hessians)
            )
            leaves[:] = (
                learning_rate * residual_sums / (hessian_sums + _L2_REGULARIZATION)
            )
            margins += leaves[nodes]
        return model

    @property
    def depth(self) -> int:
        return self.leaves.shape[1].bit_length() - 1

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        margins = np.zeros(len(inputs))
        rows = np.arange(len(inputs))
        for features, cuts, leaves in zip(*self):
            nodes = np.ones(len(inputs), int)
            for _ in range(self.depth):
                nodes = 2 * nodes + (inputs[rows, features[nodes]] > cuts[nodes])
            margins += leaves[nodes - len(leaves)]
        return margins

    def margin_sql(self, inputs: str) -> str:
        """Return the SQL equivalent of :meth:`margins` for an array of doubles. Spark constant-folds the trees."""
        trees_json = json.dumps(
            [
                dict(zip(self._fields, (values.tolist() for values in tree)))
                for tree in zip(*self)
            ]
        )
        schema = "array<struct<features array<int>, cuts array<double>, leaves array<double>>>"
        next_node_sql = f"(node, level) -> 2 * node + int({inputs}[tree.features[node]] > tree.cuts[node])"
        leaf_index_sql = f"aggregate(sequence(1, {self.depth}), 1, {next_node_sql}) - {1 << self.depth}"
        trees = f"from_json({literal(trees_json)}, '{schema}')"
        return f"aggregate({trees}, 0D, (margin, tree) -> margin + tree.leaves[{leaf_index_sql}])"


def _best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level, as the feature and the last bin of the left child."""
    num_features = bins.shape[1]
    histogram_indices = (
        (nodes[:, None] * num_features + np.arange(num_features)) * _BINS + bins
    ).ravel()
    left_residuals, left_hessians = (
        np.bincount(
            histogram_indices,
            np.repeat(values, num_features),
            num_nodes * num_features * _BINS,
        )
        .reshape(num_nodes, num_features, _BINS)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    right_residuals = left_residuals[..., -1:] - left_residuals
    right_hessians = left_hessians[..., -1:] - left_hessians
    gains = left_residuals**2 / (
        left_hessians + _L2_REGULARIZATION
    ) + right_residuals**2 / (right_hessians + _L2_REGULARIZATION)
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), _BINS)
