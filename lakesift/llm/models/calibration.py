"""Sample labelled examples, calibrate classifier margins to probabilities and choose a decision threshold."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit, pmod, xxhash64

from lakesift.llm.models.optimizer import sigmoid
from lakesift.storage.workspace import materialize_with_metrics

_NEWTON_STEPS = 50


class Calibration(NamedTuple):
    """Platt scaling parameters and the minimum probability at which a candidate is accepted."""

    slope: float
    intercept: float
    threshold: float

    @classmethod
    def fit(
        cls, margins: np.ndarray, labels: np.ndarray, min_recall: float
    ) -> "Calibration":
        """Fit on held-out examples that the classifier was not trained on.

        The threshold is 0.5, which minimizes the error rate, unless ``min_recall`` requires a lower one.
        """
        targets = np.where(
            labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
        )
        inputs = np.column_stack([margins, np.ones(len(margins))])
        coefficients = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(inputs @ coefficients)
            hessian = inputs.T * (probs * (1 - probs)) @ inputs + 0.01 * np.eye(2)
            coefficients -= np.linalg.solve(hessian, inputs.T @ (probs - targets))
        return cls(*coefficients.tolist(), 0.5).recalling(margins[labels], min_recall)

    def recalling(
        self, positive_margins: np.ndarray, min_recall: float
    ) -> "Calibration":
        """Return a copy with the highest threshold, capped at 0.5, that reaches ``min_recall`` on these positives."""
        sorted_probs = np.sort(self.probabilities(positive_margins))[::-1]
        num_required = int(np.ceil(min_recall * len(sorted_probs)))
        return self._replace(
            threshold=float(sorted_probs[:num_required].min(initial=0.5))
        )

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins.astype(np.float64) + self.intercept)


REJECT_ALL = Calibration(0.0, 0.0, 2.0)


def bounded_sample(examples_df: DataFrame, max_rows: int, seed: int) -> list[Row]:
    """Collect at most ``max_rows`` distinct examples in a pseudorandom order that is independent of partitioning."""
    examples_df, metrics = materialize_with_metrics(
        examples_df.distinct(), rows="count(*)"
    )
    sample_hash = pmod(xxhash64(lit(seed), *examples_df.columns), lit(1 << 40))
    sampled_df = examples_df.where(
        sample_hash < max_rows / max(metrics["rows"], 1) * (1 << 40)
    )
    return (
        sampled_df.orderBy(sample_hash, *examples_df.columns).limit(max_rows).collect()
    )


def holdout_mask(labels: np.ndarray) -> np.ndarray | None:
    """Return a mask holding out every fourth example per class for calibration, or None if a class has too few."""
    is_holdout = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 4 == 0
    return is_holdout if len(set(labels[is_holdout])) == 2 else None
