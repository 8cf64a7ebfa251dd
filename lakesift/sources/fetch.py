"""Fetch bytes from the files listed in a DataFrame, for cases that Spark's data sources do not support.

These cases are reading a file's first line, sampling a file, and reading the few files that Spark skips because of
their names. These helpers only transfer bytes; splitting and parsing stay in the JVM.
"""

import contextlib
import functools
import io
from collections.abc import Callable, Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from lakesift.storage import locations

_BUFFER_BYTES = 8 << 10
_BATCH_BYTES = 8 << 20


def with_text(
    rows: DataFrame,
    root: str,
    read: Callable[..., bytes | None],
    *arguments: str,
    buffer_bytes: int = _BUFFER_BYTES,
) -> DataFrame:
    """Add a ``text`` column by calling ``read`` with each row's open ``key`` file and its ``arguments`` columns.

    The file handle is reused across consecutive rows with the same key.
    """
    schema = StructType([*rows.schema, StructField("content", BinaryType())])
    fetched = rows.mapInArrow(
        functools.partial(_fetch_partition, root, read, arguments, buffer_bytes), schema
    )
    return fetched.selectExpr(*rows.columns, "CAST(content AS string) AS text")


def read_block(
    source: BinaryIO, start: int, length: int, keep_returns: bool = False
) -> bytes | None:
    """Return the complete lines that start within a byte range, joined by LF, or None if no line starts there."""
    if start:
        source.seek(start - 1)
        length -= len(source.readline(length + 1)) - 1
    content = source.read(length)
    if not content:
        return None
    if not content.endswith(b"\n"):
        content += source.readline()
    content = content.removesuffix(b"\n")
    return (
        content if keep_returns else content.removesuffix(b"\r").replace(b"\r\n", b"\n")
    )


def read_first_line(source: BinaryIO) -> bytes | None:
    """Return the first non-blank line, or just the first byte of a JSON array or markup file (often one huge line)."""
    first_byte = source.peek(1)[:1]
    return (
        first_byte
        if first_byte in (b"[", b"<")
        else next(_iter_non_blank_lines(source), None)
    )


def read_first_records(source: BinaryIO, count: int) -> bytes | None:
    """Return the first ``count`` records, joined by LF, without reading the rest of the file."""
    lines = _iter_non_blank_lines(source)
    first_line = next(lines, b"")
    header, records = (
        (None, [first_line])
        if first_line.lstrip(b" ").startswith(b"{")
        else (first_line, [])
    )
    while len(records) < count and (line := next(lines, None)) is not None:
        if line != header:
            records.append(line)
    return b"\n".join(records) or None


def has_layout(root: str, key: str, header: str) -> bool:
    """Return whether a file starts with ``header``, or with a JSON object if ``header`` is empty."""
    with _open(*locations.resolve_filesystem(root), key, _BUFFER_BYTES) as source:
        first_line = read_first_line(source) or b""
    return (
        first_line == header.encode()
        if header
        else first_line.lstrip(b" ").startswith(b"{")
    )


def _iter_non_blank_lines(source: BinaryIO) -> Iterator[bytes]:
    lines = (line.removesuffix(b"\r\n").removesuffix(b"\n") for line in source)
    return (line for line in lines if line.strip(b" \t"))


def _open(
    filesystem: fs.FileSystem, root_path: str, key: str, buffer_bytes: int
) -> BinaryIO:
    return io.BufferedReader(
        filesystem.open_input_file(f"{root_path}/{key}"), buffer_bytes
    )


def _fetch_partition(
    root: str,
    read: Callable,
    arguments: Sequence[str],
    buffer_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    root_location = locations.resolve_filesystem(root)
    current_key = None
    source = None
    with contextlib.ExitStack() as stack:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for rows_read, (key, *values) in enumerate(
                zip(*(batch[name].to_pylist() for name in ("key", *arguments))), 1
            ):
                if key != current_key:
                    stack.close()
                    current_key, source = key, stack.enter_context(
                        _open(*root_location, key, buffer_bytes)
                    )
                source.seek(0)
                contents.append(read(source, *values))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _BATCH_BYTES or rows_read == batch.num_rows:
                    rows = batch.slice(rows_read - len(contents), len(contents))
                    yield rows.append_column("content", pa.array(contents, pa.binary()))
                    contents, buffered_bytes = [], 0
