"""Imputation of missing outdoor humidity from the other measurements in the same reading."""

import dataclasses
import logging

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr, lit

from lakesift.feeds.weather import with_reading_time
from lakesift.functions.sql import aliased_columns
from lakesift.operators.versions import deduplicate_records
from lakesift.storage.parquet import write_and_read_parquet
from lakesift.storage.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

# Feature columns with their (minimum plausible, typical, maximum plausible) values. Dew point, heat index and
# THW index are derived from the humidity itself, so they are excluded to avoid target leakage.
_MEASURE_RANGES = {
    "tempout": (-80, 55, 140),
    "hitemp": (-80, 55, 140),
    "lowtemp": (-80, 55, 140),
    "bar": (25, 30, 33),
    "rain": (0, 0, 5),
    "rainrate": (0, 0, 20),
    "windspeed": (0, 3, 150),
    "hispeed": (0, 6, 250),
    "intemp": (20, 68, 120),
    "inhum": (0, 45, 100),
    "indew": (-40, 45, 100),
    "inemc": (0, 8, 35),
}
_FALLBACK_HUMIDITY = 50.0


@dataclasses.dataclass(frozen=True)
class HumidityImputationResult:
    """Imputed readings and ``test_error``, the RMSE on the test set (None if the test set is empty)."""

    readings: DataFrame
    test_error: float | None


def impute_humidity(
    feed_df: DataFrame, output_path: str, test_every: int = 5
) -> HumidityImputationResult:
    """Write deduplicated readings with ``humidity`` and an ``is_filled`` flag to the new directory ``output_path``.

    A ridge regression is fitted in one pass over the readings with a valid ``outhum``; those whose id is
    divisible by ``test_every`` are held out for evaluation.
    """
    split_expr = f"CASE WHEN observed IS NULL THEN 'missing' WHEN record_id % {test_every} = 0 THEN 'test' ELSE 'train' END"
    readings_df, metrics = materialize_with_metrics(
        with_reading_time(deduplicate_records(feed_df))
        .selectExpr("*", "IF(outhum BETWEEN 0 AND 100, outhum, NULL) AS observed")
        .selectExpr("*", f"{split_expr} AS split"),
        examples="count_if(split = 'train')",
    )
    df = readings_df.withColumn("features", array_to_vector(expr(_features())))
    if metrics["examples"]:
        estimator = LinearRegression(
            labelCol="observed",
            solver="normal",
            regParam=0.01 + 20 / metrics["examples"],
        )
        df = estimator.fit(df.where("split = 'train'")).transform(df)
    else:
        df = df.withColumn("prediction", lit(_FALLBACK_HUMIDITY))

    observation = Observation()
    prediction_expr = "round(least(greatest(prediction, 0), 100), 2)"
    imputed_df = (
        df.selectExpr(
            *feed_df.columns, "split", "observed", f"{prediction_expr} AS predicted"
        )
        .selectExpr(
            "*",
            "coalesce(double(observed), predicted) AS humidity",
            "observed IS NULL AS is_filled",
        )
        .observe(
            observation,
            *aliased_columns(
                error="sqrt(avg(IF(split = 'test', pow(predicted - observed, 2), NULL)))"
            ),
        )
    )
    output_df = write_and_read_parquet(imputed_df, output_path)
    log.info(
        "humidity: %d examples, error on held-out readings %s",
        metrics["examples"],
        observation.get["error"],
    )
    return HumidityImputationResult(output_df, observation.get["error"])


def _features() -> str:
    """Build the feature array: centered measurements, invalid-value flags, a rain flag and cyclical time features."""
    features = []
    for name, (low, typical, high) in _MEASURE_RANGES.items():
        is_valid = f"{name} >= {low} AND {name} <= {high}"
        features += [f"IF({is_valid}, {name} - {typical}, 0)", f"IF({is_valid}, 0, 1)"]
    features.append("IF(rain > 0, 1, 0)")
    day_fraction = "(hour(reading_at) + minute(reading_at) / 60) / 24"
    year_fraction = "dayofyear(reading_at) / 365.25D"
    for phase in (day_fraction, f"2 * {day_fraction}", year_fraction):
        features += [
            f"coalesce({trig_func}(2 * pi() * {phase}), 0)"
            for trig_func in ("sin", "cos")
        ]
    return "array(" + ", ".join(f"double({feature})" for feature in features) + ")"
