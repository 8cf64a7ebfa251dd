"""Validation of the fixed conversions: quarantine malformed records and audit values that are cast to null."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, NumericType, StringType

from lakesift.concurrency import run_concurrently
from lakesift.datasets import DATASETS, Dataset
from lakesift.functions.casts import cast_from_text
from lakesift.functions.numbers import is_decimal, is_integer
from lakesift.functions.sql import literal, aliased_columns
from lakesift.plans.conversion import map_records
from lakesift.plans.routing import is_delivery_of
from lakesift.sinks.csv import read_csv, write_csv
from lakesift.sources.fileset import IS_RECORD, FileSet
from lakesift.sources.records import (
    create_record_reader,
    filter_well_formed,
    with_defects,
)
from lakesift.storage import locations
from lakesift.storage.parquet import write_and_read_parquet
from lakesift.storage.workspace import materialize, create_small_dataframe

OUTCOMES = ("absent", "converted", "lost_overflow", "lost_fraction", "lost_other")


class ReconciliationError(RuntimeError):
    """Raised when a file's converted and quarantined records do not add up to its source record count."""


def convert_with_quarantine(
    files: FileSet,
    output_path: str,
    quarantine_path: str,
    datasets: Sequence[Dataset] = DATASETS,
) -> DataFrame:
    """Convert valid records, quarantine malformed ones, and return the quarantined records.

    Valid rows are written to ``<output_path>/<dataset>`` with their ``source_file``. Both the output and quarantine
    folders must be new. Each rejected record includes its source file, its ``line_place`` (1-based, counting all
    lines) and the ``reason``. The written rows of each file are then reconciled against an independent record count.
    """
    spark = files.files.sparkSession
    valid_rows_by_folder, dataset_counts = {}, []
    for dataset in datasets:
        input_files, folder = files.where(is_delivery_of(dataset)), locations.join_path(
            output_path, dataset.name
        )
        valid_rows_by_folder[folder] = map_records(
            input_files.records("key"),
            dataset.header,
            dataset.mapping,
            "key AS source_file",
        )
        dataset_counts.append(_count_records_per_file(input_files, dataset))
    record_counts, *_ = run_concurrently(
        spark,
        lambda: materialize(functools.reduce(DataFrame.union, dataset_counts)),
        *(
            functools.partial(write_csv, df, folder)
            for folder, df in valid_rows_by_folder.items()
        ),
    )
    quarantined = write_and_read_parquet(
        record_counts.where("reject IS NOT NULL").select("source_file", "reject.*"),
        quarantine_path,
    )
    reconcile(
        record_counts,
        quarantined,
        *(
            read_csv(spark, folder, df.schema)
            for folder, df in valid_rows_by_folder.items()
        ),
    )
    return quarantined


def reconcile(record_counts: DataFrame, *outputs: DataFrame) -> None:
    """Raise ``ReconciliationError`` unless each ``source_file``'s ``records`` total matches its output row count."""
    signed_counts = [
        record_counts.select("source_file", "records"),
        *(df.selectExpr("source_file", "-1") for df in outputs),
    ]
    count_diffs = (
        functools.reduce(DataFrame.union, signed_counts)
        .groupBy("source_file")
        .agg(*aliased_columns(missing="sum(records)"))
    )
    if mismatch := count_diffs.where("missing != 0").first():
        raise ReconciliationError(
            f"the outputs are {mismatch.missing} rows short for {mismatch.source_file}"
        )


def audit_cast_losses(
    files: FileSet, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """For each numeric output column, count the source values by cast outcome and the files that lost values."""
    columns, per_file_counts = [], []
    for dataset in datasets:
        numeric_entries = [
            entry
            for entry in dataset.mapping
            if isinstance(entry.data_type, NumericType)
        ]
        columns += [
            (dataset.name, position, "_".join(entry.source_path))
            for position, entry in enumerate(numeric_entries)
        ]
        reader = create_record_reader(
            dataset.header,
            [(entry.source_path, StringType()) for entry in numeric_entries],
        )
        value_exprs = ", ".join(reader.values)
        positions_by_type = {entry.data_type: [] for entry in numeric_entries}
        for position, entry in enumerate(numeric_entries):
            positions_by_type[entry.data_type].append(str(position))
        per_file_counts.append(
            filter_well_formed(
                reader.parse(files.where(is_delivery_of(dataset)).records("key"))
            )
            .selectExpr("key", f"posexplode(array({value_exprs})) AS (place, text)")
            .groupBy(
                "key",
                "place",
                *aliased_columns(
                    dataset=literal(dataset.name),
                    outcome=_cast_outcome_expr(positions_by_type),
                ),
            )
            .count()
        )
    totals = (
        functools.reduce(DataFrame.union, per_file_counts)
        .groupBy("dataset", "place")
        .agg(
            *aliased_columns(
                **{
                    outcome: f"sum(IF(outcome = '{outcome}', count, 0))"
                    for outcome in OUTCOMES
                },
                files_affected="count(DISTINCT IF(startswith(outcome, 'lost'), key, NULL))",
            )
        )
    )
    all_columns = create_small_dataframe(
        totals.sparkSession, columns, "dataset string, place int, column_name string"
    )
    return (
        all_columns.join(totals, ["dataset", "place"], "left").drop("place").fillna(0)
    )


def _count_records_per_file(files: FileSet, dataset: Dataset) -> DataFrame:
    """Count ``records`` per file: one row for all valid records, and one row with a ``reject`` per malformed record."""
    records = with_defects(
        files.ranked_lines("key", "header").where(IS_RECORD), dataset.header
    )
    reject_fields = f"line_rank + 1 AS line_place, {literal(dataset.name)} AS dataset, defect AS reason, line AS line_text"
    reject_expr = f"IF(defect IS NULL, NULL, struct({reject_fields}))"
    return records.groupBy(*aliased_columns(source_file="key", reject=reject_expr)).agg(
        *aliased_columns(records="count(*)")
    )


def _cast_outcome_expr(positions_by_type: dict[DataType, list[str]]) -> str:
    cast_checks = " ".join(
        f"WHEN place IN ({', '.join(positions)}) THEN {cast_from_text('text', data_type)} IS NOT NULL"
        for data_type, positions in positions_by_type.items()
    )
    return f"""CASE
        WHEN text IS NULL OR text = '' THEN 'absent'
        WHEN CASE {cast_checks} END THEN 'converted'
        WHEN {is_integer("text")} THEN 'lost_overflow'
        WHEN {is_decimal("text")} THEN 'lost_fraction'
        ELSE 'lost_other'
    END"""
