"""Estimate record counts and sizes for a quick crawl by sampling a bounded number of bytes from each file."""

from pyspark.sql import DataFrame

from lakesift.discovery.tables import group_tables
from lakesift.functions.sql import aliased_columns
from lakesift.sources import fetch
from lakesift.sources.fileset import IS_RECORD
from lakesift.sources.folder import BLOCK_LINES, FolderFiles

# Buffer size for reading past the end of a window to complete its last line.
_READ_AHEAD_BYTES = 512


def estimate_table_sizes(
    files: FolderFiles, windows_per_file: int = 64, window_bytes: int = 4 << 10
) -> DataFrame:
    """Estimate each table's record count and mean record size. File counts and byte totals are exact.

    Uses stratified sampling: each file is split into byte windows, which are grouped into ``windows_per_file`` equal
    strata. One window per stratum is read and weighted by the stratum size. A line belongs to the window in which
    it starts, which avoids bias towards long lines. Windows are selected by hash, so estimates are deterministic,
    and each file is opened once. A file is read in full if the sample would cover at least half of it.
    """
    files = files.in_tables()
    length_expr = f"IF(size_bytes <= {2 * windows_per_file * window_bytes}, size_bytes, {window_bytes})"
    sampled_windows = (
        files.files.selectExpr(
            "key", "table_id", "header", "size_bytes", f"{length_expr} AS length"
        )
        .repartition(files.tasks)
        .selectExpr("*", "(size_bytes - 1) DIV length + 1 AS windows")
        .selectExpr("*", f"least(windows, {windows_per_file}) AS strata")
        .selectExpr("*", "explode(sequence(0, strata - 1)) AS stratum")
        .selectExpr("*", "stratum * windows DIV strata AS first_window")
        .selectExpr("*", "(stratum + 1) * windows DIV strata - first_window AS weight")
        .selectExpr(
            "*",
            "(first_window + pmod(xxhash64(key, stratum), weight)) * length AS start",
        )
        .select("key", "start", "length", "table_id", "header", "weight")
    )
    estimates = (
        fetch.with_text(
            sampled_windows,
            files.root,
            fetch.read_block,
            "start",
            "length",
            buffer_bytes=_READ_AHEAD_BYTES,
        )
        .selectExpr("table_id", "header", "weight", f"explode({BLOCK_LINES}) AS line")
        .where(IS_RECORD)
        .groupBy("table_id")
        .agg(
            *aliased_columns(
                estimated_records="sum(weight)",
                estimated_record_size="sum(weight * octet_length(line)) / sum(weight)",
            )
        )
    )
    tables = group_tables(files.files).select(
        "table_id", "folder", "header", "file_count", "size_bytes"
    )
    return (
        tables.join(estimates, "table_id", "left")
        .fillna(0, ["estimated_records"])
        .drop("table_id")
    )
