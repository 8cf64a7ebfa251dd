"""A :class:`FileSet` backed by a directory tree on a file system."""

import dataclasses
import functools
from collections.abc import Callable, Sequence
from typing import NamedTuple, Self

import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from lakesift.functions.sql import aliased_columns
from lakesift.operators.joins import BROADCAST_BYTES, join_by_size, estimate_row_bytes
from lakesift.sources import fetch, text
from lakesift.sources.fileset import FileSet, classify, unique
from lakesift.sources.listing import Listing, list_tree
from lakesift.storage import locations
from lakesift.storage.workspace import (
    BYTES_PER_TASK,
    materialize,
    materialize_with_metrics,
    estimate_task_count,
)

BLOCK_LINES = "split(text, '\\n', -1)"

_FETCH_BYTES = 2 << 20
# Maximum size, in blocks, of a file that a single task may read without splitting.
_MAX_WHOLE_READ_BLOCKS = 8
# Maximum files per native scan: Spark's file sources keep the name and status of every file on the driver.
_FILES_PLANNED_CENTRALLY = 4096

SparkSource = Callable[[DataFrameReader, list[str]], DataFrame]


class _ScanSelection(NamedTuple):
    """Paths to scan natively, a predicate matching any remaining files, and the size of the passthrough columns."""

    paths: list[str]
    others: str | None
    carried_bytes: int


@dataclasses.dataclass(frozen=True)
class FolderFiles(FileSet):
    """A file set read with Spark's text source, which splits large files across tasks and packs small ones together.

    A ``block`` is a Spark input split. Only files that Spark would skip or misread fall back to Arrow.
    Per-file columns are joined to the lines with a broadcast join if small enough, and a shuffle join otherwise.

    A listing too large for the driver stays in a DataFrame, and tasks read its files by byte range through Arrow.
    """

    root: str
    tasks: int
    block_bytes: int = BYTES_PER_TASK

    @classmethod
    def from_listing(
        cls, root: str, listing: Listing, block_bytes: int = BYTES_PER_TASK
    ) -> Self:
        spark = listing.files.sparkSession
        num_tasks = estimate_task_count(spark, listing.file_count, listing.total_bytes)
        return cls(
            listing.files,
            locations.qualify_location(spark, root),
            num_tasks,
            block_bytes,
        )

    def classified(self) -> Self:
        """Run :func:`classify` on the first line of each file and materialize the result."""
        first_lines = fetch.with_text(
            self.files.repartition(self.tasks), self.root, fetch.read_first_line
        )
        return self.with_files(
            materialize(classify(first_lines.withColumnRenamed("text", "first_line")))
        )

    def lines(self, *passthrough_cols: str, keep_returns: bool = False) -> DataFrame:
        """Return one row per line. Set ``keep_returns`` for files with LF line endings, where a CR is data."""
        return self._lines(
            self._select(passthrough_cols), passthrough_cols, keep_returns
        )

    def ranked_lines(self, *passthrough_cols: str, where: str = "true") -> DataFrame:
        """Rank the lines of each file in two passes: count the lines per block, then number them as they are read."""
        selection = self._select(passthrough_cols)
        if selection.carried_bytes > BROADCAST_BYTES:
            return super().ranked_lines(*passthrough_cols, where=where)
        lines = (
            self._lines(selection, unique("key", *passthrough_cols))
            .where(where)
            .selectExpr("*", f"{text.ROW_INDEX_IN_TASK} AS row")
        )
        block_stats = lines.groupBy("key", "block").agg(
            *aliased_columns(first_row="min(row)", kept="count(*)")
        )
        offset_expr = "sum(kept) OVER (PARTITION BY key ORDER BY block) - kept - first_row AS shift"
        offsets, metrics = materialize_with_metrics(
            block_stats.selectExpr("key", "block", offset_expr),
            bytes=f"sum({estimate_row_bytes('key')})",
        )
        ranked = join_by_size(lines, offsets, ["key", "block"], metrics["bytes"] or 0)
        return ranked.selectExpr(
            *passthrough_cols, "block", "position", "row + shift AS line_rank", "line"
        )

    def first_records(self, count: int, *passthrough_cols: str) -> DataFrame:
        files = (
            self.in_tables()
            .files.select(*unique("key", *passthrough_cols))
            .repartition(self.tasks)
        )
        samples = fetch.with_text(
            files, self.root, functools.partial(fetch.read_first_records, count=count)
        )
        return samples.selectExpr(*passthrough_cols, f"explode({BLOCK_LINES}) AS line")

    def scan_whole(
        self,
        passthrough_cols: Sequence[str],
        source: SparkSource,
        fallback: Callable[[Self], DataFrame],
    ) -> DataFrame:
        """Read with a non-splittable Spark source, using ``fallback`` for oversized or unsupported files."""
        is_oversized = f"size_bytes > {_MAX_WHOLE_READ_BLOCKS * self.block_bytes}"
        return self._scan(
            self._select(passthrough_cols, unless=is_oversized),
            passthrough_cols,
            source,
            fallback,
        )

    @property
    def range_bytes(self) -> int:
        return min(self.block_bytes, _FETCH_BYTES)

    def byte_ranges(self, *passthrough_cols: str) -> DataFrame:
        """Return one row per ``range_bytes`` of each file, with ``key``, ``size_bytes`` and the offset as ``block``."""
        offsets_expr = f"explode(sequence(0L, greatest(size_bytes - 1, 0L), {self.range_bytes}L)) AS block"
        return self.files.selectExpr(
            *unique("key", "size_bytes", *passthrough_cols), offsets_expr
        )

    def fetched_lines(
        self, *passthrough_cols: str, keep_returns: bool = False
    ) -> DataFrame:
        """Like :meth:`lines`, but read through Arrow, which is slower and supports any file."""
        ranges = self.byte_ranges(*passthrough_cols).repartition(
            self.tasks, "key", "block"
        )
        ranges = (
            ranges
            if ranges.isStreaming
            else ranges.sortWithinPartitions("key", "block")
        )
        read_range = functools.partial(
            fetch.read_block, length=self.range_bytes, keep_returns=keep_returns
        )
        return (
            fetch.with_text(ranges, self.root, read_range, "block")
            .selectExpr(
                *passthrough_cols,
                "block",
                f"posexplode({BLOCK_LINES}) AS (place, line)",
            )
            .selectExpr(*passthrough_cols, "block", "block + place AS position", "line")
        )

    def _lines(
        self,
        selection: _ScanSelection,
        passthrough_cols: Sequence[str],
        keep_returns: bool = False,
    ) -> DataFrame:
        def read_lines(reader: DataFrameReader, paths: list[str]) -> DataFrame:
            # A task's row count is below twice the split size in bytes, so positions increase across blocks.
            return reader.text(paths, lineSep="\n").selectExpr(
                "_metadata.file_block_start AS block",
                f"2 * _metadata.file_block_start + {text.ROW_INDEX_IN_TASK} AS position",
                f"{'value' if keep_returns else text.STRIP_TRAILING_CR} AS line",
            )

        return self._scan(
            selection,
            passthrough_cols,
            read_lines,
            lambda remaining: remaining.fetched_lines(
                *passthrough_cols, keep_returns=keep_returns
            ),
        )

    def _scan(
        self,
        selection: _ScanSelection,
        passthrough_cols: Sequence[str],
        source: SparkSource,
        fallback: Callable[[Self], DataFrame],
    ) -> DataFrame:
        if not selection.paths:
            return fallback(self if selection.others else self.where("false"))
        spark = self.files.sparkSession
        reader = text.create_scan_session(
            spark, self.root, self.block_bytes
        ).read.options(**text.NO_CHECKSUM_OPTIONS)
        df = source(reader, selection.paths)
        output_cols = [*passthrough_cols, *df.columns]
        df = text.rebind_to_session(
            spark, df.selectExpr("*", f"{text.scanned_key_expr(self.root)} AS key")
        )
        if set(passthrough_cols) - {"key"}:
            df = join_by_size(
                df,
                self.files.select(*unique("key", *passthrough_cols)),
                ["key"],
                selection.carried_bytes,
            )
        df = df.select(*output_cols)
        return (
            df.unionByName(fallback(self.where(selection.others)))
            if selection.others
            else df
        )

    def _select(
        self, passthrough_cols: Sequence[str], unless: str = "false"
    ) -> _ScanSelection:
        size_expr = f"{estimate_row_bytes(*unique('key', *passthrough_cols))} AS size"
        needs_fallback = f"({self._is_misread()} OR {unless})"
        files = self.files.selectExpr(
            "key", f"NOT {needs_fallback} AS is_ordinary", size_expr
        )
        # Force a shuffle so the limit is applied once globally, not by each task that returns rows to the driver.
        files = files.limit(_FILES_PLANNED_CENTRALLY + 1).repartition(1).toArrow()
        if len(files) > _FILES_PLANNED_CENTRALLY:
            return _ScanSelection([], "true", 0)
        keys = files["key"].filter(files["is_ordinary"]).to_pylist()
        paths = [
            locations.escape_glob(locations.join_path(self.root, key))
            for key in sorted(keys)
        ]
        fallback_filter = needs_fallback if len(paths) < len(files) else None
        return _ScanSelection(
            paths, fallback_filter, pc.sum(files["size"], min_count=0).as_py()
        )

    def _is_misread(self) -> str:
        """Return a SQL predicate for files Spark would skip or misread.

        Spark also strips a byte order mark (BOM), which can only be detected once the files are classified.
        """
        has_bom = (
            "startswith(first_line, '\\uFEFF') IS TRUE"
            if "first_line" in self.files.columns
            else "false"
        )
        return f"({text.is_unsupported_by_spark(self.root)} OR {has_bom})"


def list_folder(
    spark: SparkSession,
    root: str,
    subfolder: str = "",
    recursive: bool = True,
    block_bytes: int = BYTES_PER_TASK,
) -> FolderFiles:
    """List the files in ``subfolder`` of ``root`` without opening them. Keys are relative to ``root``."""
    return FolderFiles.from_listing(
        root, list_tree(spark, root, subfolder, recursive), block_bytes
    )


def open_folder(
    spark: SparkSession,
    root: str,
    subfolder: str = "",
    recursive: bool = True,
    block_bytes: int = BYTES_PER_TASK,
) -> FolderFiles:
    """List the files in ``subfolder`` of ``root`` and classify them by content."""
    return list_folder(spark, root, subfolder, recursive, block_bytes).classified()
