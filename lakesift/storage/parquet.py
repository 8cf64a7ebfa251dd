"""Parquet I/O with an explicit schema, which skips schema inference and supports empty datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakesift.storage import locations


def read_parquet(
    spark: SparkSession, schema: StructType | str, *folders: str, **options: str
) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(**options)
        .parquet(*map(locations.escape_glob, folders))
    )


def write_and_read_parquet(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and read it back."""
    df.write.parquet(folder, partitionBy=list(partition_by) or None)
    stored_df = read_parquet(df.sparkSession, df.schema, folder)
    return stored_df.select(*df.columns) if partition_by else stored_df
