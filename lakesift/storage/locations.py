"""File system access that works the same on the driver and on executors.

A location is a Hadoop-style URI whose path is not percent-encoded. Whole-file operations that Spark has no
API for use Arrow's file systems; a ``file:`` location must be mounted on every node.
"""

import itertools
import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from typing import NamedTuple

from pyarrow import fs
from pyspark.sql import SparkSession

STAGING_PREFIX = "_lakesift-staging-"

_URI_PATTERN = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?(/.*|)", re.DOTALL)
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class FolderEntry(NamedTuple):
    name: str
    is_folder: bool
    size_bytes: int | None
    modified_ms: int | None


def qualify_location(spark: SparkSession, location: str | os.PathLike) -> str:
    """Return a fully qualified URI. A location without a scheme resolves against Spark's default file system."""
    location = os.fspath(location)
    if _URI_PATTERN.fullmatch(location):
        return location.rstrip("/")
    default_fs = spark.sql("SET fs.defaultFS").first().value
    if default_fs.startswith("file:"):
        return "file://" + os.path.abspath(location)
    if not location.startswith("/"):
        raise ValueError(f"give an absolute path or a URI instead of {location!r}")
    return default_fs.rstrip("/") + posixpath.normpath(location)


def join_path(location: str, *names: str) -> str:
    return "/".join([location, *(name for name in names if name)])


def path_of(location: str) -> str:
    """Return the location without its scheme and authority."""
    uri = _URI_PATTERN.fullmatch(location)
    return uri[3] if uri else location


def escape_glob(text: str) -> str:
    """Escape glob metacharacters in a path or name, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", text)


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for a location and the path within it."""
    uri = _URI_PATTERN.fullmatch(location)
    if uri is None or uri[1] == "file":
        return fs.LocalFileSystem(), path_of(location)
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(uri[1], uri[1])}://{uri[2] or ''}/"
    )
    return filesystem, base_path.rstrip("/") + uri[3]


def safe_join(root_path: str, key: str) -> str:
    """Join an untrusted key to ``root_path``, rejecting absolute paths and path traversal."""
    if key.startswith("/") or ".." in key.split("/"):
        raise ValueError(f"{key!r} is not a path below the root")
    return f"{root_path}/{key}"


def exists(location: str) -> bool:
    filesystem, path = resolve_filesystem(location)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def create_folder(location: str) -> None:
    filesystem, path = resolve_filesystem(location)
    filesystem.create_dir(path)


def list_folder_entries(
    filesystem: fs.FileSystem, path: str, max_stat_calls: int | None = None
) -> Iterator[FolderEntry]:
    """The files and subfolders directly in a folder; none if it does not exist.

    A mounted file system lists only names and takes a request for each size. After ``lookups`` of those, the
    remaining files come without size and time, for :func:`entries_at` to fill in elsewhere.
    """
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from _entries(
            filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
        )
    elif os.path.isdir(path):
        with os.scandir(path) as dir_entries:
            yield from stat_paths(
                filesystem,
                (entry.path for entry in itertools.islice(dir_entries, max_stat_calls)),
            )
            yield from (
                FolderEntry(entry.name, entry.is_dir(), None, None)
                for entry in dir_entries
            )


def stat_paths(
    filesystem: fs.FileSystem, paths: Iterable[str]
) -> Iterator[FolderEntry]:
    """Return an entry for the file or folder at each path, skipping missing paths."""
    return _entries(map(filesystem.get_file_info, paths))


def _entries(file_infos: Iterable[fs.FileInfo]) -> Iterator[FolderEntry]:
    for info in file_infos:
        if info.type == fs.FileType.Directory:
            yield FolderEntry(info.base_name, True, None, None)
        elif info.type == fs.FileType.File:
            yield FolderEntry(
                info.base_name, False, info.size, info.mtime_ns // 1_000_000
            )


def list_visible_names(location: str) -> list[str]:
    """Return the sorted names in a metadata or staging folder, excluding marker and temporary files."""
    return sorted(
        entry.name
        for entry in list_folder_entries(*resolve_filesystem(location))
        if entry.name[0] not in "._"
    )


def read_text(location: str) -> str:
    filesystem, path = resolve_filesystem(location)
    with filesystem.open_input_file(path) as source:
        return source.read().decode()


def write_text_atomic(location: str, text: str) -> None:
    """Write a small file atomically, by writing a temporary file and renaming it."""
    filesystem, path = resolve_filesystem(location)
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(text.encode())
    filesystem.move(temp_path, path)


@contextmanager
def temporary_folder(parent: str, prefix: str = STAGING_PREFIX) -> Iterator[str]:
    """Create a folder under ``parent`` and delete it on exit. Listings skip folders with the default prefix."""
    location = join_path(parent, prefix + uuid.uuid4().hex)
    filesystem, path = resolve_filesystem(location)
    filesystem.create_dir(path)
    try:
        yield location
    finally:
        with suppress(OSError):
            filesystem.delete_dir(path)
