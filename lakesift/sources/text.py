"""Helpers for scanning an explicit list of files with Spark's native file sources.

Spark plans a file scan on the driver from the name and size of every file. These helpers supply the exact file
list, so no other file is opened, and map each row to its source file through the ``_metadata`` column.
"""

import functools
import posixpath
import re

from pyspark.sql import DataFrame, SparkSession

from lakesift.functions.sql import matches
from lakesift.sources.fileset import HIDDEN_NAME_PATTERN
from lakesift.storage import locations
from lakesift.storage.workspace import BYTES_PER_TASK, estimate_task_count

# Row index within a task. The mask removes the upper bits of the ID, which hold the partition ID.
ROW_INDEX_IN_TASK = f"(monotonically_increasing_id() & {(1 << 33) - 1})"
STRIP_TRAILING_CR = "IF(endswith(value, '\\r'), string(substring(binary(value), 1, octet_length(value) - 1)), value)"
# Hadoop verifies a local file against any sibling ``.crc`` file, which in delivered data may be stale or unrelated.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Spark cannot read a file name containing a colon, and decompresses by extension regardless of content.
_UNSUPPORTED_NAME_PATTERN = r":|(?i:\.(?:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd))\z"
_OPEN_COST_BYTES = 256 << 10
_PARALLEL_LISTING_THRESHOLD = 4096


def scanned_key_expr(root: str) -> str:
    """Return an expression for a scanned row's file path relative to ``root``, sliced by byte offset for speed."""
    uri = "_metadata.file_path"
    path = locations.path_of(root)
    fs_prefix = "file:" if root.startswith("file:") else root.removesuffix(path)
    # Spark fills in the default host when the location does not specify one.
    prefix_bytes = (
        len(fs_prefix)
        if re.fullmatch("file:|.+://.+", fs_prefix)
        else f"length(substring_index({uri}, '/', 3))"
    )
    key_start = f"{prefix_bytes} + {len(posixpath.normpath(path or '/').rstrip('/').encode()) + 2}"
    decoded_uri = (
        f"IF(contains({uri}, '%'), url_decode(replace({uri}, '+', '%2B')), {uri})"
    )
    return f"string(substring(binary({decoded_uri}), {key_start}))"


def is_unsupported_by_spark(root: str, key: str = "key") -> str:
    """Return a SQL predicate for files that Spark's file sources would skip or misread because of their names."""
    if _jvm_uses_utf8_filenames():
        return matches(key, f"{HIDDEN_NAME_PATTERN}|{_UNSUPPORTED_NAME_PATTERN}")
    return (
        matches(key, rf"{HIDDEN_NAME_PATTERN}|{_UNSUPPORTED_NAME_PATTERN}|[^\x00-\x7F]")
        if root.isascii()
        else "true"
    )


def create_scan_session(
    spark: SparkSession, root: str, split_bytes: int = BYTES_PER_TASK
) -> SparkSession:
    """Return a copy of the session with deterministic file splits and limited file listing parallelism.

    On a mounted file system, a batch of stat calls is faster than a job that collects every status, so no job is run.
    """
    settings = spark.conf.getAll | {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
        "spark.sql.files.minPartitionNum": estimate_task_count(spark),
        "spark.sql.files.maxPartitionNum": 2**31 - 1,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": estimate_task_count(
            spark
        ),
    }
    if root.startswith("file:"):
        settings["spark.sql.sources.parallelPartitionDiscovery.threshold"] = (
            _PARALLEL_LISTING_THRESHOLD
        )
    return _clone_session(spark, frozenset(settings.items()))


def rebind_to_session(spark: SparkSession, scan_df: DataFrame) -> DataFrame:
    """Rebind a DataFrame from a :func:`create_scan_session` session to the caller's session."""
    return (
        spark.range(0)
        .where("false")
        .select()
        .unionByName(scan_df, allowMissingColumns=True)
    )


@functools.lru_cache(maxsize=8)
def _clone_session(spark: SparkSession, settings: frozenset) -> SparkSession:
    session = spark.newSession()
    for name, value in settings - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


@functools.cache
def _jvm_uses_utf8_filenames() -> bool:
    """Return whether the JVM uses UTF-8 file names. Without a UTF-8 locale it misses local files with non-ASCII names."""
    encoding_query = "SELECT reflect('java.lang.System', 'getProperty', name) FROM VALUES ('sun.jnu.encoding') AS asked(name)"
    return SparkSession.active().sql(encoding_query).first()[0] == "UTF-8"
