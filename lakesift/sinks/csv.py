"""Read and write the output CSV dialect: UTF-8, LF, a header per file, doubled quotes and no whitespace trimming."""

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, concat_ws, when, xxhash64
from pyspark.sql.types import StructType

from lakesift.functions.casts import NESTED_TYPES
from lakesift.functions.sql import literals
from lakesift.sinks.files import write_files
from lakesift.storage import locations
from lakesift.storage.workspace import create_small_dataframe

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(rows: DataFrame, folder: str) -> None:
    """Append flat rows to a folder as new CSV files, writing null as an empty field and the empty string as ``""``.

    Existing files are never modified, so jobs with different schemas can share the folder.
    """
    nested_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, NESTED_TYPES)
    ]
    if nested_columns:
        raise ValueError(
            f"CSV cannot hold the nested columns {nested_columns}; flatten them with a mapping first"
        )
    # With one column, an unquoted null or blank value would be a blank line and the row would be lost.
    rows.write.options(**CSV_OPTIONS, quoteAll=len(rows.columns) == 1).mode(
        "append"
    ).csv(folder)


def write_csv_folders(lines: DataFrame, root: str, *by: str) -> None:
    """Append serialized CSV records with mixed schemas to ``name=value`` partitions under ``root``, in one job.

    Spark's CSV writer supports only one schema, so this uses the text writer, whose files end in ``.txt``. Each task
    writes a partition's ``header`` before its first ``line`` for that partition. A null line writes only the header.
    """
    sorted_lines = _keep_first_header(lines, by).sortWithinPartitions(
        *by, col("header").isNull()
    )
    writer = sorted_lines.select(*by, concat_ws("\n", "header", "line")).write.option(
        "maxRecordsPerFile", 0
    )
    writer.mode("append").partitionBy(*by).text(
        locations.qualify_location(lines.sparkSession, root)
    )


def write_many_csv_folders(lines: DataFrame, root: str, *by: str) -> None:
    """Write like :func:`write_csv_folders`, but scale to as many partitions as there are input files.

    Spark's writer reports each partition folder to the driver, which then moves them sequentially. Here the tasks
    commit the files themselves. Partition values must not require escaping.
    """
    partition_path_args = "".join(f"'{column}=', {column}, '/', " for column in by)
    keyed_lines = _keep_first_header(lines, by).selectExpr(
        f"concat({partition_path_args}'part-', spark_partition_id(), '-{uuid.uuid4().hex}.txt') AS key",
        "0 AS block",
        "IF(header IS NULL, monotonically_increasing_id(), -1) AS position",
        "concat_ws('\\n', header, line) AS line",
    )
    write_files(keyed_lines, root)


def format_csv_record(values: Sequence[str]) -> str:
    """Return SQL that serializes two or more typed values as :func:`write_csv` would, without a line terminator."""
    options = literals(part for option in CSV_OPTIONS.items() for part in option)
    return f"to_csv(struct({', '.join(values)}), map({options}))"


def read_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    keep_empty_strings: bool = False,
) -> DataFrame:
    """Read a folder of CSV files that share one schema. A mismatched header raises an error instead of being misparsed.

    Empty fields are read as null. With ``keep_empty_strings``, quoted empty fields are read as empty strings.
    """
    folder = locations.qualify_location(spark, folder)
    if not locations.exists(folder):
        return create_small_dataframe(spark, [], schema)
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False
    )
    if keep_empty_strings:
        # Spark reads any field equal to nullValue as null, quoted or not, so use a sentinel that appears in no file.
        reader = reader.option("nullValue", uuid.uuid4().hex)
    return reader.csv(locations.escape_glob(folder))


def _keep_first_header(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    return lines.withColumn(
        "header", when(_is_first_in_task(xxhash64(*by)), col("header"))
    )


def _is_first_in_task(group_id: Column) -> Column:
    @arrow_udf("boolean")
    def is_first_in_task(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen_ids = np.zeros(0, np.int64)
        for batch in batches:
            unique_ids, first_indices = np.unique(batch, return_index=True)
            yield pa.array(
                np.isin(
                    np.arange(len(batch)), first_indices[~np.isin(unique_ids, seen_ids)]
                )
            )
            seen_ids = np.union1d(seen_ids, unique_ids)

    return is_first_in_task.asNondeterministic()(group_id)
