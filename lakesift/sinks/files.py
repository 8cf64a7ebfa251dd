"""Write text files whose names and line order are determined by the data.

Spark's writers choose their own file names, and can only produce a single file by sorting all of it in one task.
Here each task writes its blocks to staged files. A staged file that contains an entire output file is simply
renamed. Only outputs that span several staged files are concatenated, using the metadata of their chunks.
"""

import functools
import itertools
import posixpath
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lakesift.sinks.assembly import assemble_files
from lakesift.storage import locations
from lakesift.storage.workspace import materialize_with_metrics, estimate_task_count

_FILE_WINDOW = "OVER (PARTITION BY key)"
_ROWS_PER_BATCH = 10_000
_FOLDER_CACHE_SIZE = 16_384


class _LineRun(NamedTuple):
    """Consecutive lines of one block, starting at ``position``."""

    key: str
    stretch: int
    whole_file_cut: int | None
    position: int
    text: pa.Buffer


def write_files(
    lines: DataFrame, root: str, files: DataFrame | None = None, header: str = ""
) -> None:
    """Write each ``line`` to the file ``key`` under ``root``, ordered by ``position`` and terminated by LF.

    ``block`` identifies a range of consecutive lines in a file. Line order is preserved as long as each block is in
    a single partition. ``header`` is written as the first line of every file.

    ``files`` lists the ``key`` of every file to write, including files with no lines. Its optional ``cut_bytes``
    column is the number of trailing bytes to truncate, for files whose last line has no line terminator.

    If a block is known to contain its entire file, its lines may carry that byte count as ``whole_file_cut``. The task
    that writes the block then commits the file directly, and the file must be omitted from ``files``.
    """
    spark = lines.sparkSession
    root = locations.qualify_location(spark, root)
    opening = f"{header}\n".encode() if header else b""
    whole_file_cut_expr = (
        "whole_file_cut"
        if "whole_file_cut" in lines.columns
        else "int(NULL) AS whole_file_cut"
    )
    content_expr = "CAST(concat(line, '\\n') AS binary) AS content"
    encoded = lines.selectExpr(
        "key",
        "position",
        "xxhash64(key, block) AS stretch",
        whole_file_cut_expr,
        content_expr,
    )
    # Keys share long prefixes, so sorting by the numeric hash first is much faster.
    encoded = encoded.sortWithinPartitions("stretch", "key", "position")
    schema = (
        StructType(encoded.schema.fields[:2])
        .add("source", "string")
        .add("start", "long")
        .add("length", "long")
    )
    with locations.temporary_folder(root) as staging:
        write_partition = functools.partial(
            _write_staged_files, root, staging, opening, to_arrow_schema(schema)
        )
        chunks = encoded.mapInArrow(write_partition, schema)
        if files is not None:
            chunks = chunks.unionByName(files, allowMissingColumns=True)
        chunks, metrics = materialize_with_metrics(
            chunks, file_count="count(*)", byte_count="coalesce(sum(length), 0)"
        )
        cut_bytes_expr = (
            f"max(cut_bytes) {_FILE_WINDOW}" if "cut_bytes" in chunks.columns else "0"
        )
        chunks = chunks.repartition(
            estimate_task_count(spark, **metrics), "key"
        ).selectExpr(
            "* EXCEPT (length)",
            f"length - IF(position = max(position) {_FILE_WINDOW}, {cut_bytes_expr}, 0) AS length",
            f"min(source) {_FILE_WINDOW} = max(source) {_FILE_WINDOW} AND {cut_bytes_expr} = 0 AS is_whole",
        )
        assemble_files(
            chunks.sortWithinPartitions("key", "position"),
            staging,
            root,
            opening=opening,
        )


def _write_staged_files(
    root: str,
    staging: str,
    opening: bytes,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write each block to a staged file prefixed with ``opening``, and yield chunk metadata for uncommitted files.

    Each task uses its own staging folder, because file creation within a single folder is serialized.
    """
    filesystem, root_path = locations.resolve_filesystem(root)
    _, staging_path = locations.resolve_filesystem(staging)
    ensure_dir = functools.lru_cache(_FOLDER_CACHE_SIZE)(filesystem.create_dir)
    task_dir = uuid.uuid4().hex

    def write_block(
        staged_name: str, key: str, cut_bytes: int | None, runs: Iterator[_LineRun]
    ) -> Iterator[tuple]:
        ensure_dir(f"{staging_path}/{task_dir}")
        with filesystem.open_output_stream(
            f"{staging_path}/{staged_name}", compression=None
        ) as staged_file:
            staged_file.write(opening)
            if cut_bytes is None:
                yield from (
                    (
                        key,
                        run.position,
                        staged_name,
                        staged_file.tell(),
                        staged_file.write(run.text),
                    )
                    for run in runs
                )
                return
            for run, next_run in itertools.pairwise(itertools.chain(runs, [None])):
                staged_file.write(
                    run.text if next_run else run.text[: len(run.text) - cut_bytes]
                )
        ensure_dir(posixpath.dirname(target := locations.safe_join(root_path, key)))
        filesystem.move(f"{staging_path}/{staged_name}", target)

    blocks = enumerate(itertools.groupby(_iter_line_runs(batches), lambda run: run[:3]))
    chunks = (
        chunk
        for i, ((key, _, cut_bytes), runs) in blocks
        for chunk in write_block(f"{task_dir}/{i}", key, cut_bytes, runs)
    )
    for rows in itertools.batched(chunks, _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*rows)), schema=schema)


def _iter_line_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[_LineRun]:
    for batch in filter(len, batches):
        content, keys, block_hashes = (
            batch["content"],
            batch["key"],
            batch["stretch"].to_numpy(),
        )
        is_new_key = pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
        run_starts = np.flatnonzero(
            np.r_[True, (block_hashes[1:] != block_hashes[:-1]) | is_new_key]
        )
        lines_by_run = pa.ListArray.from_arrays(
            np.r_[run_starts, len(content)], content
        )
        buffers = (
            text.as_buffer()
            for text in pc.binary_join(lines_by_run, pa.scalar(b"", content.type))
        )
        yield from map(
            _LineRun,
            *(
                batch[name].take(run_starts).to_pylist()
                for name in _LineRun._fields[:-1]
            ),
            buffers,
        )
