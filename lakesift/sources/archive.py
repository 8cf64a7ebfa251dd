"""Text files stored as rows in two tables: one for file metadata and one for lines."""

import dataclasses
from typing import Self

from pyspark.sql import Column, DataFrame

from lakesift.functions.csv_text import is_blank
from lakesift.functions.sql import aliased_columns
from lakesift.sinks.files import write_files
from lakesift.sources.fileset import FileSet, classify, unique
from lakesift.storage.workspace import materialize_with_metrics, estimate_task_count

_BLOCK_EXPR = "line_no DIV 2048"
# Hash a file's blocks into a bounded number of buckets (stripes), used to salt the join between files and lines.
_STRIPE_EXPR = f"int(pmod(xxhash64({_BLOCK_EXPR}), 16384))"
# Below this many bytes per core, the lines table may have too few row groups to fully utilize the cluster.
_AMPLE_BYTES_PER_CORE = 1 << 30
_LINES_PER_TASK = 200_000


@dataclasses.dataclass(frozen=True)
class Archive:
    """A set of text files backed by a ``files`` table and a ``lines`` table.

    ``files`` has ``file_id``, ``key``, ``crlf`` and ``final_newline``, and may have additional columns.
    ``lines`` has ``file_id``, ``line_no`` and ``line_text``. Line numbers define the order within a file and may have
    gaps. Lines with no matching file are ignored.
    """

    files: DataFrame
    lines: DataFrame

    def where(self, condition: str | Column) -> Self:
        return dataclasses.replace(self, files=self.files.where(condition))

    def open(self) -> FileSet:
        """Classify the files and return a file set that reads directly from the tables."""
        file_stats = self.lines.groupBy("file_id").agg(
            *aliased_columns(
                first_line=f"min_by(line_text, IF({is_blank('line_text')}, NULL, line_no))",
                line_count="count(*)",
                text_bytes="sum(octet_length(line_text))",
                stripes=f"collect_set({_STRIPE_EXPR})",
            )
        )
        size_expr = "coalesce(text_bytes + (line_count - IF(final_newline, 0, 1)) * IF(crlf, 2, 1), 0) AS size_bytes"
        files = self.files.join(file_stats, "file_id", "left")
        files, metrics = materialize_with_metrics(
            classify(
                files.selectExpr(
                    *self.files.columns, "first_line", "stripes", size_expr
                )
            ),
            file_count="count(*)",
            byte_count="coalesce(sum(size_bytes), 0)",
        )
        spark = files.sparkSession
        is_large_input = metrics[
            "byte_count"
        ] >= _AMPLE_BYTES_PER_CORE * estimate_task_count(spark)
        return _ArchivedFiles(
            files,
            self.lines,
            None if is_large_input else estimate_task_count(spark, **metrics),
        )

    def extract(self, root: str) -> None:
        """Write each file byte for byte to its ``key`` under ``root``.

        Files are joined to their block IDs first, so the text is shuffled only once, and never by file alone.
        """
        join_keys = ["file_id", "block"]
        lines = self.lines.selectExpr(
            "file_id", f"xxhash64({_BLOCK_EXPR}) AS block", "line_no", "line_text"
        )
        files = self.files.selectExpr(
            "file_id",
            "key",
            "crlf",
            "IF(final_newline, 0, IF(crlf, 2, 1)) AS cut_bytes",
        )
        blocks = files.join(
            lines.groupBy(*join_keys).count().hint("merge"), "file_id", "left"
        )
        blocks, metrics = materialize_with_metrics(
            blocks.selectExpr(
                "*",
                "IF(count(block) OVER (PARTITION BY key) = 1, cut_bytes, NULL) AS whole_file_cut",
            ),
            line_count="coalesce(sum(count), 0)",
        )
        num_partitions = max(
            estimate_task_count(files.sparkSession),
            metrics["line_count"] // _LINES_PER_TASK,
        )
        keyed_lines = lines.repartition(num_partitions, *join_keys).join(
            blocks.hint("shuffle_hash"), join_keys
        )
        line_expr = "IF(crlf, concat(line_text, '\\r'), line_text) AS line"
        keyed_lines = keyed_lines.selectExpr(
            "key", "block", "line_no AS position", line_expr, "whole_file_cut"
        )
        write_files(
            keyed_lines,
            root,
            blocks.where("whole_file_cut IS NULL").select("key", "cut_bytes"),
        )


@dataclasses.dataclass(frozen=True)
class _ArchivedFiles(FileSet):
    """A file set that reads its lines from an archive's tables.

    If ``spread_over`` is set, the lines are shuffled into that many partitions, so parsing is parallel even with few
    row groups. Otherwise Spark chooses by size between broadcasting the files and a shuffle join on the salted key.
    """

    rows: DataFrame
    spread_over: int | None

    def lines(self, *file_columns: str) -> DataFrame:
        salted_files = self.files.selectExpr(
            *unique("file_id", *file_columns), "explode(stripes) AS stripe"
        )
        salted_lines = self.rows.selectExpr("*", f"{_STRIPE_EXPR} AS stripe")
        if self.spread_over:
            salted_lines = salted_lines.repartition(
                self.spread_over, "file_id", "stripe"
            )
            salted_files = salted_files.hint("shuffle_hash")
        return salted_lines.join(salted_files, ["file_id", "stripe"]).selectExpr(
            *file_columns,
            f"{_BLOCK_EXPR} AS block",
            "line_no AS position",
            "line_text AS line",
        )
