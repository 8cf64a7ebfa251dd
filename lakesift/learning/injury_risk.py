"""Prediction of the probability that a crash caused an injury, based on its circumstances."""

import dataclasses
import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame

from lakesift.feeds.incidents import (
    CRASH_LOCAL_TIME,
    ARRAY_FIELDS,
    get_latest_reports,
    parse_yes_no,
)
from lakesift.learning.tokens import TokenClassifier
from lakesift.storage.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

_CONDITION_COLUMNS = (
    "weather",
    "lightcond",
    "rdcondition",
    "rdsurface",
    "rdfeature",
    "trafcontrl",
    "workarea",
)
# Injury and fatality fields and record numbers are deliberately excluded to avoid target leakage.
_FEATURE_COLUMNS = (
    *ARRAY_FIELDS,
    *_CONDITION_COLUMNS,
    "numpedestrians",
    "numpassengers",
    "ta_date",
    "ta_time",
)
# Precision of the Gaussian prior on each weight. The resulting regularization weakens as the training set grows.
_PRIOR_PRECISION = 4


@dataclasses.dataclass(frozen=True)
class InjuryRiskResult:
    """The trained classifier, its scores and its test AUC.

    ``scores`` has columns ``tamainid``, ``split``, ``injured`` and ``risk``. ``test_auc`` is None unless the test
    set contains both classes.
    """

    classifier: TokenClassifier
    scores: DataFrame
    test_auc: float | None


def feature_tokens() -> str:
    """Build an expression that encodes a report's features as ``name=VALUE`` tokens, skipping nulls."""
    scalar_features = {
        name: name for name in (*_CONDITION_COLUMNS, "numpedestrians")
    } | {
        "on_foot": "nullif(trim(numpedestrians), '0') IS NOT NULL",
        "passengers": "IF(numpassengers > 5, 5, numpassengers)",
        "vehicles": "IF(array_size(vehicle_type) > 4, 4, array_size(vehicle_type))",
        "part_of_day": f"hour({CRASH_LOCAL_TIME}) DIV 4",
    }
    scalar_tokens = ", ".join(
        f"concat('{name}=', upper(trim(string({value}))))"
        for name, value in scalar_features.items()
    )
    array_tokens = (
        f"transform(coalesce({name}, array()), item -> concat('{name}=', upper(trim(item))))"
        for name in ARRAY_FIELDS
    )
    return f"array_compact(concat(array({scalar_tokens}), {', '.join(array_tokens)})) AS tokens"


def train_risk_model(
    feed_df: DataFrame, model_path: str, test_every: int = 5
) -> InjuryRiskResult:
    """Fit and save a model on the latest reports that have a valid injury flag, then score all latest reports.

    Reports whose id is divisible by ``test_every`` are held out for evaluation.
    """
    split_expr = f"CASE WHEN injured IS NULL THEN 'unlabelled' WHEN tamainid % {test_every} = 0 THEN 'test' ELSE 'train' END"
    reports_df, metrics = materialize_with_metrics(
        get_latest_reports(feed_df, "injuries", *_FEATURE_COLUMNS)
        .selectExpr(
            "tamainid", f"{parse_yes_no('injuries')} AS injured", feature_tokens()
        )
        .selectExpr("tamainid", f"{split_expr} AS split", "injured", "tokens"),
        examples="count_if(split = 'train')",
        can_test="bool_or(split = 'test' AND injured) AND bool_or(split = 'test' AND NOT injured)",
    )
    train_df = reports_df.where("split = 'train'").selectExpr(
        "tokens", "injured AS label"
    )
    regularization = _PRIOR_PRECISION / max(metrics["examples"], 1)
    classifier = TokenClassifier.fit(
        train_df, model_path, regularization, iterations=20
    )
    scores_df = classifier.score(reports_df, "risk").drop("tokens")
    test_auc = None
    if metrics["can_test"]:
        test_df = scores_df.where("split = 'test'").selectExpr(
            "risk", "double(injured) AS label"
        )
        test_auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
            test_df
        )
    log.info(
        "injury risk: %d examples, area under the ROC curve on held-out reports %s",
        metrics["examples"],
        test_auc,
    )
    return InjuryRiskResult(classifier, scores_df, test_auc)
