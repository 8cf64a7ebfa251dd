"""Hard-link or copy immutable files to additional paths, on the executors."""

import contextlib
import functools
import os
import posixpath
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, Row

from lakesift.storage import locations
from lakesift.storage.workspace import estimate_task_count


def link_files(names: DataFrame, root: str) -> None:
    """Hard-link each ``source`` file under ``root`` to its ``key``, falling back to a copy."""
    spark = names.sparkSession
    repartitioned = (
        names.select("source", "key")
        .repartition(estimate_task_count(spark), "key")
        .sortWithinPartitions("key")
    )
    repartitioned.foreachPartition(
        functools.partial(_link_partition, locations.qualify_location(spark, root))
    )


def _link_partition(root: str, names: Iterator[Row]) -> None:
    filesystem, root_path = locations.resolve_filesystem(root)
    ensure_dir = functools.lru_cache(filesystem.create_dir)
    for source, key in names:
        ensure_dir(posixpath.dirname(target := locations.safe_join(root_path, key)))
        _link_or_copy(filesystem, locations.safe_join(root_path, source), target)


def _link_or_copy(filesystem: fs.FileSystem, source: str, target: str) -> None:
    if isinstance(filesystem, fs.LocalFileSystem):
        with contextlib.suppress(OSError):
            os.link(source, target)
            return
        # An earlier attempt of this task may have created the link, and copying a file onto itself would truncate it.
        if os.path.exists(target) and os.path.samefile(source, target):
            return
    filesystem.copy_file(source, target)
