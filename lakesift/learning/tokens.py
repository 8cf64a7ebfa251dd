"""A binary classifier over sets of tokens."""

import dataclasses
from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakesift.storage.workspace import create_small_dataframe

NUM_FEATURES = 1 << 14
# Gradients are summed in nondeterministic order; the floating-point noise is far below this precision.
_DECIMALS = 4


@dataclasses.dataclass(frozen=True)
class TokenClassifier:
    """Logistic regression on hashed ``tokens``: the model size is fixed and unseen tokens need no special handling."""

    model: LogisticRegressionModel

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        model_path: str,
        regularization: float,
        iterations: int,
    ) -> Self:
        """Train on rows of ``tokens`` and a boolean ``label``, save the model and return the reloaded copy.

        An empty example of each class is added as a prior, so single-class or empty input still produces a model.
        """
        prior_df = create_small_dataframe(
            train_df.sparkSession,
            [([], 0.0), ([], 1.0)],
            "tokens array<string>, label double",
        )
        estimator = LogisticRegression(
            regParam=regularization, maxIter=iterations, standardization=False
        )
        train_df = train_df.selectExpr("tokens", "double(label) AS label").union(
            prior_df.coalesce(1)
        )
        estimator.fit(_hash_tokens(train_df)).save(model_path)
        return cls.load(model_path)

    @classmethod
    def load(cls, model_path: str) -> Self:
        return cls(LogisticRegressionModel.load(model_path))

    def score(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the probability of the positive class as ``output_column``."""
        probability = F.round(vector_to_array(col("probability"))[1], _DECIMALS)
        return self.model.transform(_hash_tokens(df)).select(
            *df.columns, probability.alias(output_column)
        )


def _hash_tokens(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    ).transform(df)
