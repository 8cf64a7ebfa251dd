"""Content-based dataset prediction for files whose names match no route, trained on already routed files."""

import dataclasses
from typing import Self

from pyspark.sql import DataFrame

from lakesift.datasets import INCIDENTS, WEATHER
from lakesift.functions.csv_text import is_blank
from lakesift.functions.sql import literal, aliased_columns
from lakesift.learning.tokens import NUM_FEATURES, TokenClassifier
from lakesift.sources.fileset import FileSet

# Matches a word or the first character of a line. Numbers are skipped because they say little about the dataset.
_TOKEN_PATTERN = r"\p{L}++|^."


def tokenize_files(files: FileSet, *carry_columns: str) -> DataFrame:
    """Return one row per non-empty file with the ``tokens`` of its full text.

    Tokens are hashed before aggregation, which bounds the size of the set regardless of file size.
    """
    tokens_expr = (
        f"array_distinct(regexp_extract_all(line, {literal(_TOKEN_PATTERN)}, 0))"
    )
    return (
        files.lines("key", *carry_columns)
        .where(f"NOT {is_blank('line')}")
        .selectExpr("key", *carry_columns, f"explode_outer({tokens_expr}) AS token")
        .selectExpr("key", *carry_columns, f"pmod(hash(token), {NUM_FEATURES}) AS slot")
        .distinct()
        .groupBy("key", *carry_columns)
        .agg(*aliased_columns(tokens="CAST(collect_list(slot) AS array<string>)"))
    )


@dataclasses.dataclass(frozen=True)
class FileRouter:
    """Predicts a file's dataset. ``fit`` saves the model so that it can be loaded to score later deliveries."""

    classifier: TokenClassifier

    @classmethod
    def fit(cls, routed_df: DataFrame, model_path: str) -> Self:
        """Train on files with ``tokens`` and a ``routed_dataset``. Strong regularization tolerates misnamed files."""
        train_df = routed_df.selectExpr(
            "tokens", f"routed_dataset = '{WEATHER.name}' AS label"
        )
        return cls(
            TokenClassifier.fit(train_df, model_path, regularization=0.1, iterations=12)
        )

    @classmethod
    def load(cls, model_path: str) -> Self:
        return cls(TokenClassifier.load(model_path))

    def suggest(self, files_df: DataFrame) -> DataFrame:
        """Add ``predicted_dataset`` and the model's ``confidence`` in it."""
        return self.classifier.score(files_df, "is_weather").selectExpr(
            *files_df.columns,
            f"IF(is_weather >= 0.5, '{WEATHER.name}', '{INCIDENTS.name}') AS predicted_dataset",
            "round(greatest(is_weather, 1 - is_weather), 4) AS confidence",
        )
