"""Track each table's files in a stored manifest, which works the same way for one file or millions."""

from pyspark.sql import DataFrame

from lakesift.functions.sql import aliased_columns
from lakesift.sources.text import is_unsupported_by_spark

MANIFEST_COLUMNS = (
    "table_id string, key string, size_bytes bigint, partition_values array<string>"
)

_EMPTY_STRING_ARRAY = "CAST(array() AS array<string>)"
_COLUMN_DEFAULTS = {
    "partition_keys": _EMPTY_STRING_ARRAY,
    "partition_values": _EMPTY_STRING_ARRAY,
    "separator": "','",
}


def table_membership(files: DataFrame, root: str) -> DataFrame:
    """Aggregate the classified files into one row per table, using :func:`file_aggregates`."""
    group_columns = [
        "table_id",
        "folder",
        "header",
        "classification",
        "separator",
        "partition_keys",
    ]
    return (
        _member_files(files)
        .groupBy(*group_columns)
        .agg(*aliased_columns(**file_aggregates(root)))
    )


def file_aggregates(root: str) -> dict[str, str]:
    """Return the SQL aggregates for a table definition's file statistics. The digest tracks file keys and sizes."""
    return {
        "file_count": "count(*)",
        "file_bytes": "coalesce(sum(size_bytes), 0)",
        "files_digest": "coalesce(bit_xor(xxhash64(key, size_bytes)), 0)",
        "files_beyond_spark": f"count_if({is_unsupported_by_spark(root)})",
    }


def manifest_rows(files: DataFrame) -> DataFrame:
    return _member_files(files).select(
        "table_id", "key", "size_bytes", "partition_values"
    )


def _member_files(files: DataFrame) -> DataFrame:
    default_exprs = (
        f"{value} AS {name}"
        for name, value in _COLUMN_DEFAULTS.items()
        if name not in files.columns
    )
    return files.where("table_id IS NOT NULL").selectExpr("*", *default_exprs)
