"""A set of text files whose metadata is a DataFrame, so files can be filtered and joined before they are read."""

import dataclasses
import hashlib
from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import Column, DataFrame

from lakesift.functions.csv_text import column_names, is_record, split_fields
from lakesift.functions.sql import literal, matches, with_computed
from lakesift.operators.running import with_exclusive_cumsum

FILE_NAME = "substring_index(key, '/', -1)"
FOLDER = f"left(key, length(key) - length({FILE_NAME}) - 1)"
IS_RECORD = is_record("line", "header")
# Marker files, checksums and in-progress output, which Spark's built-in readers skip.
HIDDEN_NAME_PATTERN = r"(?:^|/)[._]|\._COPYING_(?:/|\z)"
IS_HIDDEN = matches("key", HIDDEN_NAME_PATTERN)
# A first line that starts a JSON or markup document cannot be the header of a delimited file.
IS_DOCUMENT_START = matches("first_line", r"^ *+[{\[<]")


@dataclasses.dataclass(frozen=True)
class FileSet(ABC):
    """Base class for a readable set of text files.

    ``files`` has one row per file, with its ``key`` (a relative path) and ``size_bytes``. After classification it also
    has the columns added by :func:`classify`. The read methods accept ``file_columns``, the names of the ``files``
    columns to include on every line.
    """

    files: DataFrame

    def with_files(self, files: DataFrame) -> Self:
        return dataclasses.replace(self, files=files)

    def where(self, condition: str | Column) -> Self:
        return self.with_files(self.files.where(condition))

    def with_columns(self, **expressions: str) -> Self:
        """Add file-level columns, which are computed once per file rather than once per line."""
        return self.with_files(
            self.files.selectExpr(
                "*", *(f"{expr} AS {name}" for name, expr in expressions.items())
            )
        )

    def of_format(self, classification: str) -> Self:
        return self.where(self.files.classification == classification)

    def in_tables(self) -> Self:
        """Filter to CSV and JSON Lines files. Empty and unrecognized files do not belong to any table."""
        return self.where("table_id IS NOT NULL")

    @property
    def layout(self) -> list[str]:
        """The columns that determine how a file's lines are parsed. Without ``separator``, CSV is comma-delimited."""
        return [
            name
            for name in ("header", "field_count", "separator")
            if name in self.files.columns
        ]

    @abstractmethod
    def lines(self, *file_columns: str) -> DataFrame:
        """Return every ``line`` without its line terminator.

        ``position`` orders the lines within a file. ``block`` identifies a contiguous, bounded-size range of the file.
        """

    def records(self, *file_columns: str) -> DataFrame:
        """Return the data lines, excluding blank lines, headers and exact duplicates of the header."""
        return (
            self.lines(*unique(*file_columns, "header"))
            .where(IS_RECORD)
            .select(*file_columns, "block", "position", "line")
        )

    def ranked_lines(self, *file_columns: str, where: str = "true") -> DataFrame:
        """Return the lines matching ``where``, with a zero-based ``line_rank`` among the matches in each file."""
        lines = self.lines(*unique("key", *file_columns)).where(where)
        ranked = with_exclusive_cumsum(
            lines, "1", name="line_rank", group="key", block="block", order="position"
        )
        return ranked.select(*file_columns, "block", "position", "line_rank", "line")

    def first_records(self, count: int, *file_columns: str) -> DataFrame:
        """Return the first ``count`` records of each CSV and JSON Lines file, limiting per block and then per file."""
        records = self.in_tables().records(*unique("key", *file_columns))
        for partition_keys in ("key, block", "key"):
            row_number_expr = f"row_number() OVER (PARTITION BY {partition_keys} ORDER BY position) AS place"
            records = (
                records.selectExpr("*", row_number_expr)
                .where(f"place <= {count}")
                .drop("place")
            )
        return records.select(*file_columns, "line")


def classify(files: DataFrame) -> DataFrame:
    """Classify files by ``first_line``, their first non-blank line, ignoring file names and extensions.

    Adds ``folder``, ``file_name``, ``classification`` (csv, json, empty or unknown), ``field_count`` for CSV,
    ``header`` (the first line for CSV, empty for JSON Lines) and ``table_id``, which is shared by files
    with the same folder and header. The last two are null for files that do not belong to any table.
    """
    field_count_expr = f"nullif(array_size({split_fields('first_line')}), 1)"
    classification_expr = """CASE
        WHEN first_line IS NULL THEN 'empty'
        WHEN startswith(ltrim(first_line), '{') THEN 'json'
        WHEN field_count IS NOT NULL THEN 'csv'
        ELSE 'unknown'
    END"""
    return (
        with_computed(
            files, field_count=f"IF({IS_DOCUMENT_START}, NULL, {field_count_expr})"
        )
        .selectExpr(
            "*",
            f"{FOLDER} AS folder",
            f"{FILE_NAME} AS file_name",
            f"{classification_expr} AS classification",
        )
        .selectExpr(
            "*",
            "CASE classification WHEN 'csv' THEN first_line WHEN 'json' THEN '' END AS header",
        )
        .selectExpr("*", f"{table_id_expr(files)} AS table_id")
    )


def table_id_expr(files: DataFrame, location_expr: str = "folder") -> str:
    """Return a SQL expression for a file's table ID: a hash of its location, header and any non-comma separator."""
    separator_expr = (
        "IF(separator = ',', '', concat('\\n', separator))"
        if "separator" in files.columns
        else "''"
    )
    return f"md5(concat({location_expr}, '\\n', header, {separator_expr}))"


def table_id(folder: str, header: str) -> str:
    """Return the table ID that :func:`classify` assigns to files with this folder and header."""
    return hashlib.md5(
        f"{folder}\n{header}".encode(), usedforsecurity=False
    ).hexdigest()


def has_column(name: str) -> str:
    """Return a SQL predicate matching classified CSV files that have a column with this lowercase name."""
    return f"array_contains({column_names('header')}, {literal(name)})"


def unique(*names: str) -> list[str]:
    return list(dict.fromkeys(names))
