"""Convert each input file to exactly one output file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakesift.concurrency import parallel_map
from lakesift.datasets import DATASETS, Dataset
from lakesift.functions.sql import literal, aliased_columns
from lakesift.plans.outputs import read_dataset_rows, output_field
from lakesift.plans.routing import is_delivery_of
from lakesift.sinks.csv import format_csv_record
from lakesift.sinks.files import write_files
from lakesift.sources.folder import FolderFiles, list_folder
from lakesift.sources.records import create_record_reader, filter_well_formed

_SUFFIX = ".csv"


def convert_file_by_file(
    files: FolderFiles, output: str, datasets: Sequence[Dataset] = DATASETS
) -> None:
    """Write each input file's rows, in order, to ``<dataset>/<key>.csv``, or only the header if it has no rows.

    The blocks of a large input file are converted in parallel, without shuffling any rows.
    """

    def convert(dataset: Dataset) -> None:
        reader = create_record_reader(dataset.header, dataset.mapping.sources)
        input_files = files.where(is_delivery_of(dataset))
        output_key_expr = (
            f"concat({literal(dataset.name + '/')}, key, '{_SUFFIX}') AS key"
        )
        rows = filter_well_formed(reader.parse(input_files.records("key")))
        lines = rows.selectExpr(
            output_key_expr,
            "block",
            "position",
            f"{format_csv_record(reader.values)} AS line",
        )
        write_files(
            lines,
            output,
            input_files.files.selectExpr(output_key_expr),
            dataset.mapping.header,
        )

    parallel_map(files.files.sparkSession, convert, datasets)


def measure_file_outputs(
    spark: SparkSession, output: str, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Compute the output file count, row count and time range for each input file."""
    time_expr = output_field(
        {dataset.name: dataset.time_column for dataset in datasets}, datasets
    )
    files = list_folder(spark, output).with_columns(
        dataset="substring_index(key, '/', 1)",
        input_key=f"substr(left(key, length(key) - {len(_SUFFIX)}), instr(key, '/') + 1)",
    )
    metrics = (
        read_dataset_rows(files, datasets, "key")
        .selectExpr("key", f"nullif({time_expr}, '') AS time")
        .groupBy("key")
    )
    metrics = metrics.agg(
        *aliased_columns(row_count="count(*)", earliest="min(time)", latest="max(time)")
    )
    return (
        files.files.join(metrics, "key", "left")
        .groupBy("input_key", "dataset")
        .agg(
            *aliased_columns(
                output_files="int(count(*))",
                rows_written="coalesce(sum(row_count), 0)",
                min_time="min(earliest)",
                max_time="max(latest)",
            )
        )
    )
