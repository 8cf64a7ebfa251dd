"""Parallel reader for CSV files with multiline quoted fields.

Spark's ``multiLine`` option reads each file in a single task. This module finds record boundaries by quote parity
instead: a multiline record runs from a line with an odd number of quotes to the next such line. A first pass finds
the files containing such lines. Only those files are shuffled, by block, to compute a running count of them.
"""

import dataclasses
from typing import Self

from pyspark.sql import DataFrame

from lakesift.functions.sql import aliased_columns
from lakesift.operators.running import with_exclusive_cumsum
from lakesift.sources.fileset import FileSet, unique
from lakesift.sources.folder import FolderFiles
from lakesift.storage.workspace import materialize_with_metrics

MAX_RECORD_BYTES = 256 << 20

_QUOTE_PARITY = """(octet_length(line) - octet_length(replace(line, '"'))) % 2"""
_BROKEN_QUOTING = '""?'


@dataclasses.dataclass(frozen=True)
class MultilineFiles(FileSet):
    """A file set that merges consecutive lines into one ``line`` until its quotes are balanced.

    A record left unterminated at end of file is always malformed, so it is represented by its first line, prefixed
    with a marker that fails field splitting. Set ``keep_returns`` for files with LF line endings, where a CR is data.

    Two stray quotes turn everything between them into one record. Record sizes are therefore checked before any
    task assembles them, and a record larger than ``max_record_bytes`` raises an error that names its file.
    """

    source: FolderFiles
    keep_returns: bool = False
    max_record_bytes: int = MAX_RECORD_BYTES

    @classmethod
    def of(cls, source: FolderFiles, keep_returns: bool = False) -> Self:
        return cls(source.files, source, keep_returns)

    def lines(self, *passthrough_cols: str) -> DataFrame:
        odd_line_counts = (
            self._single_lines(self.files, "key")
            .groupBy("key")
            .agg(*aliased_columns(odd_lines=f"sum({_QUOTE_PARITY})"))
        )
        at_risk_expr = (
            f"count_if(odd_lines > 1 AND size_bytes > {self.max_record_bytes})"
        )
        files, metrics = materialize_with_metrics(
            self.files.join(odd_line_counts, "key"), at_risk=at_risk_expr
        )
        lines = self._single_lines(
            files.where("odd_lines > 0"), *unique("key", "odd_lines", *passthrough_cols)
        )
        lines = lines.selectExpr("*", f"{_QUOTE_PARITY} AS odd")
        lines = with_exclusive_cumsum(
            lines,
            "odd",
            name="odd_before",
            group="key",
            block="block",
            order="position",
        )
        is_multiline = "(odd = 1 OR odd_before % 2 = 1)"
        record_expr = f"concat(IF(size(parts) = 1, '{_BROKEN_QUOTING}', ''), array_join(parts.line, '\\n'))"
        fragments = lines.where(f"{is_multiline} AND odd_before < odd_lines")
        fragments = fragments.selectExpr("*", "odd_before DIV 2 AS record_no")
        if metrics["at_risk"]:
            self._refuse_oversized(fragments)
        merged_records = (
            fragments.groupBy(*unique("key", *passthrough_cols), "record_no")
            .agg(
                *aliased_columns(
                    block="min(block)",
                    parts="sort_array(collect_list(struct(position, line)))",
                )
            )
            .selectExpr(
                *passthrough_cols,
                "block",
                "parts[0].position AS position",
                f"{record_expr} AS line",
            )
        )
        balanced_lines = self._single_lines(
            files.where("odd_lines = 0"), *passthrough_cols
        )
        return balanced_lines.union(
            lines.where(f"NOT {is_multiline}").select(*balanced_lines.columns)
        ).union(merged_records)

    def _refuse_oversized(self, fragments: DataFrame) -> None:
        record_sizes = fragments.groupBy("key", "record_no").agg(
            *aliased_columns(size="sum(octet_length(line) + 1) - 1")
        )
        if record := record_sizes.where(f"size > {self.max_record_bytes}").first():
            raise ValueError(
                f"{record.key} has a record of {record.size} bytes; it may hold a stray quote"
            )

    def _single_lines(self, files: DataFrame, *passthrough_cols: str) -> DataFrame:
        return self.source.with_files(files).lines(
            *passthrough_cols, keep_returns=self.keep_returns
        )
