"""Read an output folder shared by several conversions. Each file's dataset is identified by its header."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from lakesift.concurrency import parallel_map
from lakesift.datasets import DATASETS, Dataset
from lakesift.functions.csv_text import split_fields
from lakesift.functions.sql import literal, aliased_columns
from lakesift.sinks.csv import CSV_OPTIONS
from lakesift.sources.fileset import IS_HIDDEN
from lakesift.sources.folder import FolderFiles, list_folder
from lakesift.sources.multiline import MultilineFiles
from lakesift.storage.workspace import create_small_dataframe

NON_EMPTY_FIELD_COUNT = "array_size(array_remove(fields, ''))"


def read_output_rows(
    files: FolderFiles, num_columns: int | None, *passthrough_cols: str
) -> DataFrame:
    """Read the data rows of CSV files written by this library as ``fields``, an array of ``num_columns`` non-null strings.

    Fields may span lines, so Spark's CSV source reads each file in one task. Large files are read by line instead.
    """
    field_names = [f"_{index}" for index in range(num_columns or 1)]

    def read_with_csv_source(reader: DataFrameReader, paths: list[str]) -> DataFrame:
        rows = reader.options(**CSV_OPTIONS, multiLine=True).csv(
            paths, ", ".join(f"{name} string" for name in field_names)
        )
        return rows.selectExpr(
            f"array({', '.join(f"coalesce({name}, '')" for name in field_names)}) AS fields"
        )

    def read_by_line(remaining_files: FolderFiles) -> DataFrame:
        rows = (
            MultilineFiles.of(remaining_files, keep_returns=True)
            .ranked_lines(*passthrough_cols)
            .where("line_rank > 0")
        )
        padded_fields = (
            f"concat({split_fields('line')}, array_repeat('', {len(field_names)}))"
        )
        return rows.selectExpr(
            *passthrough_cols,
            f"slice({padded_fields}, 1, {len(field_names)}) AS fields",
        )

    return files.scan_whole(passthrough_cols, read_with_csv_source, read_by_line)


def read_dataset_rows(
    files: FolderFiles, datasets: Sequence[Dataset], *passthrough_cols: str
) -> DataFrame:
    """Read each dataset's files with :func:`read_output_rows` and union the rows, adding a ``dataset`` column."""

    def read_dataset(dataset: Dataset) -> DataFrame:
        rows = read_output_rows(
            files.where(f"dataset = {literal(dataset.name)}"),
            len(dataset.mapping),
            *passthrough_cols,
        )
        return rows.selectExpr(f"{literal(dataset.name)} AS dataset", "*")

    return functools.reduce(
        DataFrame.union, parallel_map(files.files.sparkSession, read_dataset, datasets)
    )


def dataset_by_header(datasets: Sequence[Dataset] = DATASETS) -> str:
    when_clauses = (
        f"WHEN {literal(dataset.mapping.header)} THEN {literal(dataset.name)}"
        for dataset in datasets
    )
    return f"CASE header {' '.join(when_clauses)} END"


def output_field(
    column_by_dataset: dict[str, str], datasets: Sequence[Dataset] = DATASETS
) -> str:
    """Return a SQL expression for the output field that ``column_by_dataset`` names for the row's ``dataset``."""
    when_clauses = (
        f"WHEN {literal(dataset.name)} THEN {dataset.mapping.flat_schema.names.index(column_by_dataset[dataset.name])}"
        for dataset in datasets
    )
    return f"get(fields, CASE dataset {' '.join(when_clauses)} END)"


def open_output(
    spark: SparkSession, folder: str, datasets: Sequence[Dataset] = DATASETS
) -> FolderFiles:
    """List the data files currently in the folder, each with its ``dataset``."""
    files = list_folder(spark, folder).where(f"NOT {IS_HIDDEN}").classified()
    return files.with_columns(dataset=dataset_by_header(datasets)).where(
        "dataset IS NOT NULL"
    )


def measure_output(
    files: FolderFiles, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Compute ``file_count``, ``row_count`` and ``filled_cells`` per dataset, including datasets with no output."""
    all_datasets = create_small_dataframe(
        files.files.sparkSession,
        [(dataset.name,) for dataset in datasets],
        "dataset string",
    )
    return (
        read_dataset_rows(files, datasets)
        .selectExpr("dataset", f"{NON_EMPTY_FIELD_COUNT} AS filled")
        .unionByName(files.files.select("dataset", "key"), allowMissingColumns=True)
        .unionByName(all_datasets, allowMissingColumns=True)
        .groupBy("dataset")
        .agg(
            *aliased_columns(
                file_count="count(key)",
                row_count="count(filled)",
                filled_cells="coalesce(sum(filled), 0)",
            )
        )
    )


def count_rows_per_day(
    files: FolderFiles,
    day_columns: dict[str, str],
    datasets: Sequence[Dataset] = DATASETS,
) -> DataFrame:
    """Count output rows by dataset and by the unvalidated ``yyyy-MM-dd`` prefix of each dataset's day column."""
    day_expr = f"left({output_field(day_columns, datasets)}, 10)"
    return (
        read_dataset_rows(files, datasets)
        .groupBy("dataset", *aliased_columns(day_text=day_expr))
        .agg(*aliased_columns(row_count="count(*)"))
    )
