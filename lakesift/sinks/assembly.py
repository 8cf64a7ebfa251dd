"""Assemble files from byte ranges (chunks) of other files, on the executors.

Each file is written to a staging path and renamed only once complete, so failed or duplicate task attempts are safe.
On a mounted file system, one task copies the start of a large file and many tasks write the rest in parallel. On
stores that allow only one sequential writer per file, a single task writes the entire file, one chunk at a time.
"""

import functools
import itertools
import operator
import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row
from pyspark.sql.pandas.types import from_arrow_schema

from lakesift.storage import locations
from lakesift.storage.workspace import (
    BYTES_PER_TASK,
    materialize_with_metrics,
    estimate_task_count,
)

_ROWS_PER_BATCH = 10_000
_PENDING_CHUNK_SCHEMA = pa.schema(
    dict.fromkeys(("target", "draft", "source"), pa.string())
    | dict.fromkeys(("start", "length", "offset"), pa.int64())
)


def assemble_files(
    pieces: DataFrame,
    source_root: str,
    root: str,
    bytes_per_task: int = BYTES_PER_TASK,
    opening: bytes = b"",
) -> None:
    """Write one file per ``key`` under ``root``, consisting of the ``opening`` prefix followed by the key's chunks.

    Each row of ``pieces`` describes a chunk of ``length`` bytes at offset ``start`` of a ``source`` file. A key's
    chunks must be contiguous and ordered within one partition. Chunks with a null ``source`` are skipped.
    If ``is_whole`` is true, the source is already the complete staged file and is renamed instead of copied.
    """
    is_whole_expr = "is_whole" if "is_whole" in pieces.columns else "false AS is_whole"
    pieces = pieces.selectExpr("key", "source", "start", "length", is_whole_expr)
    with locations.temporary_folder(root) as staging:
        write_partition = functools.partial(
            _write_initial_chunks, source_root, root, staging, bytes_per_task, opening
        )
        pending_chunks, metrics = materialize_with_metrics(
            pieces.mapInArrow(
                write_partition, from_arrow_schema(_PENDING_CHUNK_SCHEMA)
            ),
            byte_count="sum(length)",
        )
        if metrics["byte_count"] is not None:
            repartitioned = pending_chunks.repartition(
                estimate_task_count(pieces.sparkSession, **metrics)
            )
            repartitioned.foreachPartition(
                functools.partial(_write_remaining_chunks, source_root)
            )
            pending_chunks.select("draft", "target").distinct().foreachPartition(
                _commit_staged_files
            )


def _write_initial_chunks(
    source_root: str,
    root: str,
    staging: str,
    bytes_per_task: int,
    opening: bytes,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write about ``bytes_per_task`` of each file (all of it on non-local stores) and yield the remaining chunks."""
    source_location = locations.resolve_filesystem(source_root)
    filesystem, root_path = locations.resolve_filesystem(root)
    _, staging_path = locations.resolve_filesystem(staging)

    def start_file(
        key: str, is_whole: bool | None, pieces: Iterator[dict]
    ) -> Iterator[dict]:
        paths = {
            "target": locations.safe_join(root_path, key),
            "draft": f"{staging_path}/{uuid.uuid4().hex}",
        }
        filesystem.create_dir(posixpath.dirname(paths["target"]))
        pieces = filter(operator.itemgetter("source"), pieces)
        if is_whole:
            _commit_staged_file(
                filesystem,
                f"{source_location[1]}/{next(pieces)['source']}",
                paths["target"],
            )
            return
        with filesystem.open_output_stream(
            paths["draft"], compression=None
        ) as staged_file:
            offset, is_complete = staged_file.write(opening), True
            for chunk in pieces:
                if offset < bytes_per_task or not isinstance(
                    filesystem, fs.LocalFileSystem
                ):
                    staged_file.write(_read(*source_location, chunk))
                else:
                    is_complete = False
                    yield chunk | paths | {"offset": offset}
                offset += chunk["length"]
        if is_complete:
            filesystem.move(paths["draft"], paths["target"])

    chunk_rows = (row for batch in batches for row in batch.to_pylist())
    chunks_by_file = itertools.groupby(
        chunk_rows, operator.itemgetter("key", "is_whole")
    )
    pending_chunks = (
        chunk
        for group_key, chunks in chunks_by_file
        for chunk in start_file(*group_key, chunks)
    )
    for rows in itertools.batched(pending_chunks, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(rows), _PENDING_CHUNK_SCHEMA)


def _write_remaining_chunks(source_root: str, pieces: Iterator[Row]) -> None:
    source_location = locations.resolve_filesystem(source_root)
    for chunk in pieces:
        with open(chunk.draft, "r+b") as staged_file:
            staged_file.seek(chunk.offset)
            staged_file.write(_read(*source_location, chunk))


def _commit_staged_files(files: Iterator[Row]) -> None:
    for staged_path, target in files:
        _commit_staged_file(fs.LocalFileSystem(), staged_path, target)


def _commit_staged_file(filesystem: fs.FileSystem, draft: str, target: str) -> None:
    # An earlier attempt of this task may have already committed the file.
    if (
        filesystem.get_file_info(draft).is_file
        or not filesystem.get_file_info(target).is_file
    ):
        filesystem.move(draft, target)


def _read(filesystem: fs.FileSystem, source_path: str, chunk: dict | Row) -> bytes:
    with filesystem.open_input_file(f"{source_path}/{chunk['source']}") as source:
        content = source.read_at(chunk["length"], chunk["start"])
    if len(content) != chunk["length"]:
        raise OSError(f"{chunk['source']} has become shorter since it was listed")
    return content
