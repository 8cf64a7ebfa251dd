"""Header analysis: catalog column names, drift from an expected header, and delimiter detection."""

from pyspark.sql import DataFrame

from lakesift.discovery.tables import group_tables
from lakesift.functions.csv_text import (
    DELIMITERS,
    column_names,
    is_record,
    split_fields,
)
from lakesift.functions.sql import literal, aliased_columns, with_computed
from lakesift.sources.fileset import IS_DOCUMENT_START, FileSet, table_id_expr


def header_names(files: FileSet) -> DataFrame:
    """Return each CSV table's header fields with their lowercase catalog names, flagging name collisions."""
    return (
        group_tables(files.of_format("csv").files)
        .selectExpr(
            "table_id",
            "folder",
            "header",
            f"posexplode({split_fields('header')}) AS (place, raw_name)",
        )
        .selectExpr(
            "folder",
            "header",
            "place + 1 AS column_no",
            "raw_name",
            "lower(raw_name) AS column_name",
            "count(*) OVER (PARTITION BY table_id, lower(raw_name)) > 1 AS collides",
        )
    )


def detect_header_drift(files: FileSet, expected_header: str) -> DataFrame:
    """Return the files whose first line is not the expected header, with the reason and any missing or extra columns."""
    verdict_expr = """CASE
        WHEN classification = 'empty' THEN 'empty'
        WHEN classification != 'csv' THEN 'not_csv'
        WHEN NOT arrays_overlap(names, expected) THEN 'no_header'
        WHEN names = expected THEN 'spelling'
        WHEN sort_array(names) = sort_array(expected) THEN 'reordered'
        ELSE 'columns_differ'
    END"""
    extra_columns_expr = "filter(names, name -> NOT array_contains(expected, name))"
    return (
        files.files.where(f"NOT first_line <=> {literal(expected_header)}")
        .transform(
            with_computed,
            names=column_names("header"),
            expected=column_names(literal(expected_header)),
        )
        .selectExpr("*", f"{verdict_expr} AS verdict")
        .selectExpr(
            "file_name",
            "verdict",
            "IF(verdict = 'columns_differ', array_except(expected, names), array()) AS missing_columns",
            f"IF(verdict = 'columns_differ', {extra_columns_expr}, array()) AS extra_columns",
        )
    )


def detect_delimiters(files: FileSet) -> DataFrame:
    """Detect the delimiter of each delimited file using all of its records.

    A candidate is valid if it splits the header into two or more fields and at least half of the records into the
    same number. The valid candidate with the most fields is selected; files with no valid candidate get nulls.
    """
    field_count_exprs = {
        f"{name}_width": f"nullif(array_size({split_fields('first_line', separator)}), 1)"
        for name, separator in DELIMITERS.items()
    }
    files = files.where(f"NOT {IS_DOCUMENT_START}").with_columns(**field_count_exprs)
    match_exprs = {
        f"{name}_fits": f"{name}_width IS NOT NULL AND array_size({split_fields('line', separator)}) = {name}_width"
        for name, separator in DELIMITERS.items()
    }
    match_counts = (
        files.lines("key", "first_line", *field_count_exprs)
        .where(is_record("line", "first_line"))
        .transform(with_computed, **match_exprs)
        .groupBy("key")
        .agg(
            *aliased_columns(
                record_count="count(*)",
                **{column: f"count_if({column})" for column in match_exprs},
            )
        )
    )
    candidate_exprs = ", ".join(
        _score_delimiter(name, -index) for index, name in enumerate(DELIMITERS)
    )
    return (
        files.files.join(match_counts, "key", "left")
        .fillna(0, ["record_count", *match_exprs])
        .selectExpr(
            "key", "record_count", f"array_max(array({candidate_exprs})) AS best"
        )
        .select(
            "key",
            "best.delimiter",
            "best.field_count",
            "record_count",
            "best.well_formed",
        )
    )


def with_separators(files: FileSet) -> DataFrame:
    """Add a ``separator`` column to the classified files and reclassify those with a non-comma delimiter as CSV.

    A delimiter must split the header, so a file whose first line contains no other candidate defaults to the comma.
    """
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {literal(separator)}"
        for name, separator in DELIMITERS.items()
    )
    has_other_delimiter = " OR ".join(
        f"contains(first_line, {literal(separator)})"
        for separator in DELIMITERS.values()
        if separator != ","
    )
    non_comma_files = detect_delimiters(files.where(has_other_delimiter)).where(
        "delimiter != 'comma'"
    )
    non_comma_files = non_comma_files.selectExpr(
        "key", f"CASE delimiter {when_clauses} END AS mark", "field_count AS width"
    )
    reclassified_files = files.files.join(non_comma_files, "key", "left").selectExpr(
        "* EXCEPT (mark, width, field_count, classification, header, table_id)",
        "coalesce(mark, ',') AS separator",
        "coalesce(width, field_count) AS field_count",
        "IF(mark IS NULL, classification, 'csv') AS classification",
        "IF(mark IS NULL, header, first_line) AS header",
    )
    return reclassified_files.selectExpr(
        "*", f"{table_id_expr(reclassified_files)} AS table_id"
    )


def _score_delimiter(name: str, priority: int) -> str:
    """Build a SQL struct expression that sorts better candidates last and is null for an invalid candidate."""
    struct_fields = f"{name}_width AS field_count, {priority}, '{name}' AS delimiter, {name}_fits AS well_formed"
    return f"IF({name}_width IS NOT NULL AND 2 * {name}_fits >= record_count, struct({struct_fields}), NULL)"
