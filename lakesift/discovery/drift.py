"""Trace type drift back to the files that introduced it."""

from pyspark.sql import DataFrame

from lakesift.discovery.evidence import csv_evidence, collect_json_evidence
from lakesift.functions import kinds
from lakesift.functions.csv_text import column_names
from lakesift.functions.paths import join_path
from lakesift.functions.sql import aliased_columns
from lakesift.sources.fileset import FileSet
from lakesift.sources.records import read_csv_rows
from lakesift.storage.workspace import materialize


def find_type_widening_files(files: FileSet, arrival_column: str) -> DataFrame:
    """Find the files that first widened a CSV column's type, with arrival order given by ``arrival_column``.

    With only three types, the earliest file at or above each type determines the full history, which avoids sorting
    each table's files. Only the matching files are parsed again, to find the values that do not fit the old type.
    """

    def earliest_file_expr(min_kind: int) -> str:
        return (
            f"min(IF(kinds >= {min_kind}, struct({arrival_column}, key, kinds), NULL))"
        )

    earliest_files = (
        csv_evidence(files, ["table_id", "key", arrival_column])
        .where("place >= 0")
        .groupBy("table_id", "place")
        .agg(
            *aliased_columns(
                as_long=earliest_file_expr(kinds.LONG),
                as_double=earliest_file_expr(kinds.DOUBLE),
                as_string=earliest_file_expr(kinds.STRING),
            )
        )
    )
    transitions_expr = f"stack(2, {kinds.LONG}, as_long, as_double, {kinds.DOUBLE}, as_double, as_string)"
    widenings_by_file = (
        earliest_files.selectExpr(
            "place", f"{transitions_expr} AS (old_kind, holder, culprit)"
        )
        .where("culprit.key != holder.key")
        .groupBy("culprit.key")
        .agg(
            *aliased_columns(
                widenings="collect_list(struct(place, old_kind, culprit.kinds AS new_kinds))"
            )
        )
    )
    widening_files = files.with_files(
        materialize(files.files.join(widenings_by_file, "key"))
    )
    return (
        read_csv_rows(widening_files, "key", "folder", "header", "widenings")
        .selectExpr("key", "folder", "header", "fields", "inline(widenings)")
        .where(f"{kinds.csv_kind('fields[place]')} > old_kind")
        .groupBy("folder", "header", "key", "place", "old_kind", "new_kinds")
        .agg(*aliased_columns(misfit_count="count(*)", example="min(fields[place])"))
        .selectExpr(
            "folder",
            "header",
            "place + 1 AS column_no",
            f"{kinds.type_name('new_kinds')} AS new_type",
            f"{column_names('header')}[place] AS column_name",
            f"{kinds.type_name('old_kind')} AS old_type",
            "key",
            "misfit_count",
            "example",
        )
    )


def find_json_kind_conflicts(files: FileSet, arrival_column: str) -> DataFrame:
    """Find JSON fields with mixed value types, reporting each type's share and the first file that contained it."""
    kind_name_expr = f"""CASE kinds
        WHEN {kinds.STRING} THEN 'string'
        WHEN {kinds.BOOLEAN} THEN 'boolean'
        WHEN {kinds.ARRAY} THEN 'array'
        WHEN {kinds.OBJECT} THEN 'object'
        ELSE 'number'
    END"""
    return (
        collect_json_evidence(files, ["key", arrival_column])
        .where(f"place >= 0 AND kinds != {kinds.NULL}")
        .groupBy(*aliased_columns(field_path=join_path("path"), kind=kind_name_expr))
        .agg(
            *aliased_columns(
                value_count="sum(value_count)",
                file_count="count(DISTINCT key)",
                first_file=f"min(struct({arrival_column}, key)).key",
            )
        )
        .selectExpr(
            "*", "sum(value_count) OVER (PARTITION BY field_path) AS path_values"
        )
        .where("value_count < path_values")
        .selectExpr("*", "value_count / path_values AS share")
        .select(
            "field_path", "kind", "value_count", "share", "file_count", "first_file"
        )
    )
