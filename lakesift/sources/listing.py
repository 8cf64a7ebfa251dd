"""Distributed directory listing that runs on the executors.

Spark's file index lives on the driver and omits empty files and names that start with ``_`` or ``.``.
This listing includes them, and stays in a DataFrame regardless of the number of files.
"""

import functools
import itertools
import posixpath
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from lakesift.functions.sql import literal
from lakesift.storage import locations
from lakesift.storage.workspace import materialize_with_metrics, estimate_task_count

FOLDERS_PER_TASK = 256
LOOKUPS_PER_FOLDER = 10_000

_ROWS_PER_BATCH = 10_000
_ENTRY_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_ms": pa.int64(),
    }
)


class Listing(NamedTuple):
    """A listing result. ``files`` has each file's ``key`` (relative to the root), ``size_bytes`` and ``modified_ms``."""

    files: DataFrame
    file_count: int
    total_bytes: int


def list_tree(
    spark: SparkSession,
    root: str,
    subfolder: str = "",
    recursive: bool = True,
    folders_per_visit: int = FOLDERS_PER_TASK,
    lookups_per_folder: int = LOOKUPS_PER_FOLDER,
) -> Listing:
    """List the files in ``subfolder`` of ``root`` without opening them. A missing folder is treated as empty.

    Each task walks a bounded number of folders and returns the rest as pending, to be repartitioned across the
    cluster for the next pass. Files in a large folder that each need a stat call are deferred in the same way.
    A small tree therefore takes one job, while a large one is listed in parallel whether it is deep or flat.
    """
    folder_budget = folders_per_visit if recursive else 1
    list_partition = functools.partial(
        _list_partition,
        locations.qualify_location(spark, root),
        folder_budget,
        lookups_per_folder,
    )
    is_pending = (
        "size_bytes IS NULL" if recursive else "size_bytes IS NULL AND NOT is_folder"
    )
    pending = spark.range(0, 1, 1, 1).selectExpr(
        f"{literal(subfolder.strip('/'))} AS key", "true AS is_folder"
    )
    pass_dfs, pass_metrics = [], []
    while True:
        entries, metrics = materialize_with_metrics(
            pending.mapInArrow(list_partition, from_arrow_schema(_ENTRY_SCHEMA)),
            pending=f"count_if({is_pending})",
            files="count(size_bytes)",
            total="coalesce(sum(size_bytes), 0)",
        )
        pass_dfs.append(entries)
        pass_metrics.append(metrics)
        if not metrics["pending"]:
            break
        num_tasks = min(
            metrics["pending"],
            estimate_task_count(spark, file_count=metrics["pending"]),
        )
        pending = (
            entries.where(is_pending).select("key", "is_folder").repartition(num_tasks)
        )
    return Listing(
        functools.reduce(DataFrame.union, pass_dfs)
        .where("size_bytes IS NOT NULL")
        .drop("is_folder"),
        sum(metrics["files"] for metrics in pass_metrics),
        sum(metrics["total"] for metrics in pass_metrics),
    )


def _list_partition(
    root: str, folder_budget: int, lookups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root_path = locations.resolve_filesystem(root)

    def list_entries(key: str, is_folder: bool) -> Iterator[tuple]:
        if is_folder:
            return _walk_folders(filesystem, root_path, key, folder_budget, lookups)
        return (
            (key, *entry[1:])
            for entry in locations.stat_paths(
                filesystem, [locations.join_path(root_path, key)]
            )
        )

    entries = (
        entry
        for batch in batches
        for row in batch.to_pylist()
        for entry in list_entries(**row)
    )
    for rows in itertools.batched(entries, _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*rows)), schema=_ENTRY_SCHEMA)


def _walk_folders(
    filesystem: fs.FileSystem,
    root_path: str,
    start_key: str,
    folder_budget: int,
    lookups: int,
) -> Iterator[tuple]:
    """Yield the files in up to ``folder_budget`` folders, followed by the unvisited folders."""
    pending_folders = [start_key]
    for _ in range(folder_budget):
        if not pending_folders:
            return
        folder = pending_folders.pop()
        for entry in locations.list_folder_entries(
            filesystem, locations.join_path(root_path, folder), lookups
        ):
            key = posixpath.join(folder, entry.name)
            if not entry.is_folder:
                yield key, False, entry.size_bytes, entry.modified_ms
            elif not entry.name.startswith(locations.STAGING_PREFIX):
                pending_folders.append(key)
    for folder in pending_folders:
        yield folder, True, None, None
