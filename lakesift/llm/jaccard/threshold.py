"""Size and overlap bounds for a Jaccard threshold, in integer arithmetic so that borderline pairs are exact."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np


class Threshold(NamedTuple):
    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(
            *Fraction(similarity).limit_denominator(1_000_000).as_integer_ratio()
        )

    def is_met(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return self.denominator * overlap >= self.numerator * (size_sum - overlap)

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix filter length: any matching set shares at least one shingle from this prefix."""
        return size * (self.denominator - self.numerator) // self.denominator + 1

    def required_overlap(self, size: str, other_size: str) -> str:
        """Return a SQL expression for the minimum overlap that sets of these sizes need to meet the threshold."""
        divisor = self.numerator + self.denominator
        return f"(({self.numerator} * ({size} + {other_size}) + {divisor - 1}) DIV {divisor})"
