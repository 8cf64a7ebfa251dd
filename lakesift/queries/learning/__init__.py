"""Queries that train the models on a train/test split of the labelled rows and then score all rows."""

from pyspark.sql import DataFrame, SparkSession

from lakesift.learning.file_router import FileRouter, tokenize_files
from lakesift.learning.humidity import impute_humidity
from lakesift.learning.injury_risk import train_risk_model
from lakesift.plans.routing import routed_dataset
from lakesift.queries.inputs import load_landing_archive, table
from lakesift.storage.workspace import materialize, new_scratch_location


def learn_file_router(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each delivery's dataset from its content. Every seventh routed file is held out for testing."""
    split_expr = "CASE WHEN routed_dataset IS NULL THEN 'unrouted' WHEN file_id % 7 = 0 THEN 'test' ELSE 'train' END"
    files = (
        load_landing_archive(spark, data_dir)
        .open()
        .with_columns(routed_dataset=routed_dataset())
        .with_columns(split=split_expr)
    )
    tokenized = materialize(tokenize_files(files, "routed_dataset", "split"))
    router = FileRouter.fit(
        tokenized.where("split = 'train'"), new_scratch_location(spark, "router-model")
    )
    return (
        router.suggest(tokenized).drop("tokens").withColumnRenamed("key", "file_name")
    )


def learn_missing_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weather record's outdoor humidity, imputing missing values with a model's predictions."""
    imputed = impute_humidity(
        table(spark, data_dir, "weather_readings"),
        new_scratch_location(spark, "filled-readings"),
    )
    return imputed.readings.select(
        "record_id", "split", "observed", "predicted", "humidity"
    )


def learn_injury_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the injury probability of each current crash report, using only the crash circumstances as features."""
    return train_risk_model(
        table(spark, data_dir, "crash_incidents"),
        new_scratch_location(spark, "risk-model"),
    ).scores
