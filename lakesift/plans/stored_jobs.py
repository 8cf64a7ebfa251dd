"""Validate, run and repair user-defined conversion jobs that are stored in tables."""

import dataclasses
from typing import Self

from pyspark.sql import DataFrame

from lakesift.discovery.evidence import collect_evidence
from lakesift.discovery.schemas import FIELD_NAME, schema_fields, typed_fields
from lakesift.discovery.tables import group_tables
from lakesift.functions.numbers import parse_decimal
from lakesift.functions.paths import split_path
from lakesift.functions.sql import literals, aliased_columns
from lakesift.plans.bulk import convert_by_entries, read_converted_rows
from lakesift.sources.fileset import FileSet
from lakesift.storage.workspace import materialize

TARGET_TYPES = ("string", "double", "long", "int", "short")

# A job's output folder: its name sanitized for use in a path, plus its id to avoid collisions.
_TARGET_FOLDER_EXPR = (
    "concat('job-', job_id, '-', regexp_replace(job_name, '[^A-Za-z0-9_-]', '_'))"
)


@dataclasses.dataclass(frozen=True)
class JobRun:
    """Result of running stored jobs. ``outcomes`` has each job's output folder (``target``) and ``outcome``.

    The outcome is ``written``, ``refused``, ``no_input`` or ``no_entries``. ``entries`` holds the mapping entries
    of the accepted jobs.
    """

    outcomes: DataFrame
    entries: DataFrame
    output: str

    @property
    def column_measures(self) -> DataFrame:
        """Counts and a checksum for each output column of the jobs that ran, computed from the output CSV.

        ``total`` is the sum of values for a numeric column and the sum of lengths for a string column.
        """
        column_metrics = (
            read_converted_rows(self.entries, self.output)
            .selectExpr("target", "posexplode(fields) AS (place, text)")
            .groupBy("target", "place", "text")
            .count()
            .groupBy("target", "place")
            .agg(
                *aliased_columns(
                    rows_written="sum(count)",
                    filled="sum(IF(text = '', 0, count))",
                    distinct_values="count_if(text != '')",
                    total_length="double(sum(count * length(text)))",
                    total_value=f"sum(count * {parse_decimal('text')})",
                )
            )
        )
        column_index_expr = (
            "row_number() OVER (PARTITION BY job_id ORDER BY entry_no) - 1 AS place"
        )
        return (
            self.entries.selectExpr("*", column_index_expr)
            .join(column_metrics, ["target", "place"], "left")
            .selectExpr(
                "job_name",
                "entry_no",
                "rows_written",
                "filled",
                "distinct_values",
                "IF(target_type = 'string', total_length, total_value) AS total",
            )
            .fillna(0)
        )


@dataclasses.dataclass(frozen=True)
class StoredJobs:
    """Conversion job definitions and their mapping entries.

    ``jobs`` has ``job_id``, ``job_name`` and ``source_folder``. A job reads every table in its source folder.
    ``entries`` has ``job_id``, ``entry_no``, ``source_path``, ``source_type``, ``target_name`` and ``target_type``.
    """

    jobs: DataFrame
    entries: DataFrame

    def only(self, job_name: str) -> Self:
        jobs = self.jobs.where(self.jobs.job_name == job_name)
        if jobs.isEmpty():
            raise LookupError(f"there is no stored job named {job_name!r}")
        return dataclasses.replace(self, jobs=jobs)

    def validate(self, files: FileSet) -> DataFrame:
        """Validate entries against freshly inferred schemas, returning a ``verdict`` per entry and source table."""
        files = self._sources(files)
        tables = group_tables(files.files).select("table_id", "folder", "header")
        source_columns = (
            schema_fields(typed_fields(tables, collect_evidence(files)))
            .groupBy("table_id", *aliased_columns(source_path=FIELD_NAME))
            .agg(
                *aliased_columns(
                    matches="count(*)",
                    actual_type="IF(count(*) = 1, min(data_type), NULL)",
                )
            )
        )
        verdict_expr = """CASE
            WHEN flaw IS NOT NULL THEN flaw
            WHEN table_id IS NULL THEN 'no_table'
            WHEN matches IS NULL THEN 'missing_source'
            WHEN matches > 1 THEN 'ambiguous_source'
            WHEN source_type != actual_type THEN 'type_differs'
            ELSE 'ok'
        END AS verdict"""
        return (
            self._checked_entries()
            .join(tables, "folder", "left")
            .join(source_columns, ["table_id", "source_path"], "left")
            .selectExpr(
                "job_name",
                "entry_no",
                "coalesce(header, '') AS header",
                "source_path",
                "actual_type",
                verdict_expr,
            )
        )

    def run(self, files: FileSet, output: str) -> JobRun:
        """Run all jobs in one pass. A job with an invalid target column is rejected without affecting the others."""
        is_refused_expr = (
            "bool_or(flaw IS NOT NULL) OVER (PARTITION BY job_id) AS is_refused"
        )
        entries = materialize(self._checked_entries().selectExpr("*", is_refused_expr))
        accepted_entries = entries.where("NOT is_refused")
        files = self._sources(files)
        tables = group_tables(files.files)
        path_expr = (
            f"IF(header = '', {split_path('source_path')}, array(source_path)) AS path"
        )
        convert_by_entries(
            files,
            accepted_entries.join(tables, "folder").selectExpr("*", path_expr),
            output,
        )

        outcome_expr = """CASE
            WHEN is_refused IS NULL THEN 'no_entries'
            WHEN is_refused THEN 'refused'
            WHEN has_input THEN 'written'
            ELSE 'no_input'
        END AS outcome"""
        input_folders = tables.selectExpr(
            "folder AS source_folder", "true AS has_input"
        ).distinct()
        outcomes = (
            self.jobs.join(
                entries.select("job_id", "is_refused").distinct(), "job_id", "left"
            )
            .join(input_folders, "source_folder", "left")
            .selectExpr("job_name", f"{_TARGET_FOLDER_EXPR} AS target", outcome_expr)
        )
        return JobRun(outcomes, accepted_entries, output)

    def affected_by(self, renames: DataFrame) -> DataFrame:
        """Add ``entries_to_repair`` to suggested renames, listing the entries that still reference the old column."""
        column_references = (
            self._checked_entries()
            .groupBy("folder", *aliased_columns(old_column="source_path"))
            .agg(
                *aliased_columns(
                    users="sort_array(collect_list(concat(job_name, ':', entry_no)))"
                )
            )
        )
        return renames.join(
            column_references, ["folder", "old_column"], "left"
        ).selectExpr(*renames.columns, "coalesce(users, array()) AS entries_to_repair")

    def _sources(self, files: FileSet) -> FileSet:
        folders = self.jobs.selectExpr("source_folder AS folder")
        return files.with_files(files.files.join(folders, "folder", "left_semi"))

    def _checked_entries(self) -> DataFrame:
        """Join entries to their jobs and add ``flaw``, the validation error for the target column, if any."""
        error_expr = f"""CASE
            WHEN target_type NOT IN ({literals(TARGET_TYPES)}) THEN 'bad_target_type'
            WHEN count(*) OVER (PARTITION BY job_id, lower(column_name)) > 1 THEN 'duplicate_target'
        END AS flaw"""
        jobs = self.jobs.selectExpr(
            "job_id",
            "job_name",
            "source_folder AS folder",
            f"{_TARGET_FOLDER_EXPR} AS target",
        )
        entries = self.entries.selectExpr(
            "*", "replace(target_name, '`') AS column_name"
        )
        return jobs.join(entries, "job_id").selectExpr("*", error_expr)
