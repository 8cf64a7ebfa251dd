"""A character-level CNN that scores a string given its left and right context.

Each character is embedded together with its region (left context, string or right context). One convolution runs
over all three regions, each region is max-pooled separately, and a hidden layer combines the pooled features with
the string's log length. Examples are concatenated, so strings of any length need no truncation or fixed-size
padding.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from lakesift.llm.models.optimizer import Weights, random_weights, sigmoid

Example = tuple[str, str, str]

_ALPHABET_SIZE = 128
_NUM_REGIONS = 3
_KERNEL_WIDTH = 5
_EDGE_PADDING = "\0" * (_KERNEL_WIDTH // 2)
_POSITIONS_AT_ONCE = 1 << 14


class _Layout(NamedTuple):
    """A batch of examples packed into one sequence.

    ``centres`` holds the indices in ``symbols`` at which the kernel is applied, and ``pools`` the pooling group
    (example and region) of each.
    """

    symbols: np.ndarray
    centres: np.ndarray
    pools: np.ndarray
    log_lengths: np.ndarray

    @classmethod
    def of(cls, examples: Sequence[Example]) -> "_Layout":
        padded = (
            (_EDGE_PADDING, f"\0{before}", value, f"{after}\0", _EDGE_PADDING)
            for before, value, after in examples
        )
        segments = [segment for example in padded for segment in example]
        lengths = np.array([len(segment) for segment in segments])
        code_points = np.frombuffer("".join(segments).encode("utf-32-le"), np.uint32)
        example_ids, segment_ids = np.divmod(
            np.repeat(np.arange(len(segments)), lengths), _NUM_REGIONS + 2
        )
        region_ids = np.clip(segment_ids - 1, 0, _NUM_REGIONS - 1)
        centres = np.flatnonzero(region_ids == segment_ids - 1)
        symbols = (
            np.minimum(code_points, _ALPHABET_SIZE - 1) + _ALPHABET_SIZE * region_ids
        )
        log_lengths = np.log(
            lengths[2 :: _NUM_REGIONS + 2, None] / 16, dtype=np.float32
        )
        return cls(
            symbols,
            centres,
            (example_ids * _NUM_REGIONS + region_ids)[centres],
            log_lengths,
        )

    def windows(self, chunk: slice) -> np.ndarray:
        return self.symbols[
            self.centres[chunk, None] + np.arange(_KERNEL_WIDTH) - _KERNEL_WIDTH // 2
        ]


class CharCnn:
    def __init__(
        self,
        rng: np.random.Generator,
        embedding: int = 10,
        filters: int = 32,
        hidden: int = 32,
    ):
        num_features = _NUM_REGIONS * filters + 1
        self.weights: Weights = {
            "embedding": random_weights(
                rng, _NUM_REGIONS * _ALPHABET_SIZE, embedding, scale=0.3
            ),
            "filters": random_weights(
                rng,
                _KERNEL_WIDTH * embedding,
                filters,
                scale=(_KERNEL_WIDTH * embedding) ** -0.5,
            ),
            "hidden": random_weights(
                rng, num_features, hidden, scale=num_features**-0.5
            ),
            "hidden_bias": np.zeros(hidden, np.float32),
            "readout": random_weights(rng, hidden, scale=hidden**-0.5),
        }
        # Initialize three channels as character class indicators, so learning generalizes e.g. from one digit to all.
        for channel, predicate in enumerate((str.isdigit, str.isupper, str.islower)):
            self.weights["embedding"][:, channel] = [
                predicate(chr(code)) for code in range(_ALPHABET_SIZE)
            ] * _NUM_REGIONS

    def margins(self, examples: Sequence[Example]) -> np.ndarray:
        layout = _Layout.of(examples)
        pooled = np.zeros(
            (_NUM_REGIONS * len(examples), self.weights["filters"].shape[1]),
            self.weights["filters"].dtype,
        )
        for chunk_start in range(0, len(layout.centres), _POSITIONS_AT_ONCE):
            chunk = slice(chunk_start, chunk_start + _POSITIONS_AT_ONCE)
            pools, starts = np.unique(layout.pools[chunk], return_index=True)
            conv_outputs = self._inputs(layout.windows(chunk)) @ self.weights["filters"]
            pooled[pools] = np.maximum(
                pooled[pools], np.maximum.reduceat(conv_outputs, starts)
            )
        return self._head(pooled, layout)[1] @ self.weights["readout"]

    def gradients(self, examples: Sequence[Example], labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss by backpropagation."""
        weights = self.weights
        layout = _Layout.of(examples)
        windows = layout.windows(slice(None))
        inputs = self._inputs(windows)
        conv_outputs = inputs @ weights["filters"]
        starts = np.flatnonzero(np.diff(layout.pools, prepend=-1))
        max_indices = starts[:, None] + np.stack(
            [region.argmax(axis=0) for region in np.split(conv_outputs, starts[1:])]
        )
        pooled = np.maximum(np.take_along_axis(conv_outputs, max_indices, axis=0), 0)
        features, hidden = self._head(pooled, layout)

        grad_margin = (sigmoid(hidden @ weights["readout"]) - labels) / len(labels)
        grad_hidden = np.outer(grad_margin, weights["readout"]) * (hidden > 0)
        grad_pooled = (grad_hidden @ weights["hidden"][:-1].T).reshape(pooled.shape) * (
            pooled > 0
        )
        grad_conv = np.zeros_like(conv_outputs)
        np.put_along_axis(grad_conv, max_indices, grad_pooled, axis=0)
        grad_inputs = (grad_conv @ weights["filters"].T).reshape(windows.size, -1)
        channel_grads = [
            np.bincount(windows.ravel(), grad, len(weights["embedding"]))
            for grad in grad_inputs.T
        ]
        return {
            "embedding": np.column_stack(channel_grads),
            "filters": inputs.T @ grad_conv,
            "hidden": features.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "readout": grad_margin @ hidden,
        }

    def _inputs(self, windows: np.ndarray) -> np.ndarray:
        return self.weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)

    def _head(
        self, pooled: np.ndarray, layout: _Layout
    ) -> tuple[np.ndarray, np.ndarray]:
        features = np.hstack(
            [pooled.reshape(len(layout.log_lengths), -1), layout.log_lengths]
        )
        return features, np.maximum(
            features @ self.weights["hidden"] + self.weights["hidden_bias"], 0
        )
