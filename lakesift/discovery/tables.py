"""Group classified files into tables and compute table statistics."""

from pyspark.sql import DataFrame

from lakesift.functions import json_text
from lakesift.functions.csv_text import split_fields
from lakesift.functions.sql import literal, aliased_columns, with_computed
from lakesift.sources.fileset import FileSet, table_id_expr

# Matches trailing Hive-style partition folders (name=value, with a non-empty name).
_PARTITION_SUFFIX_PATTERN = r"(?:/[^/=][^/=]*+=[^/]*+)++\z"


def group_tables(files: DataFrame) -> DataFrame:
    """Return one row per table: a folder's CSV files with an identical header, or its JSON Lines files."""
    return (
        files.where("table_id IS NOT NULL")
        .groupBy("table_id", "folder", "header", "classification")
        .agg(
            *aliased_columns(
                file_count="count(*)",
                size_bytes="sum(size_bytes)",
                first_key="min(key)",
                last_key="max(key)",
            )
        )
    )


def table_statistics(files: FileSet) -> DataFrame:
    """Compute exact record counts and sizes per table. Sizes are in UTF-8 bytes, excluding line endings."""
    is_well_formed = f"""IF(field_count IS NULL,
        {json_text.is_object("line")},
        array_size({split_fields("line")}) <=> field_count)"""
    records = with_computed(
        files.in_tables().records("table_id", "field_count"),
        is_well_formed=is_well_formed,
    )
    record_stats = records.groupBy("table_id").agg(
        *aliased_columns(
            record_count="count(*)",
            malformed_count="count_if(NOT is_well_formed)",
            record_bytes="sum(octet_length(line))",
            avg_record_size="sum(octet_length(line)) / count(*)",
            max_record_size="bigint(max(octet_length(line)))",
        )
    )
    tables = group_tables(files.files).select(
        "table_id", "folder", "header", "file_count"
    )
    return tables.join(record_stats, "table_id", "left").fillna(
        0, ["record_count", "malformed_count", "record_bytes"]
    )


def merge_partition_folders(files: DataFrame) -> DataFrame:
    """Regroup files so that trailing ``name=value`` folders are partitions of one table.

    ``folder`` becomes the table root and the file's original folder is kept as ``partition_folder``.
    ``partition_keys`` and ``partition_values`` list the partition levels, outermost first, as raw strings.
    """
    suffix = f"regexp_extract(concat('/', partition_folder), {literal(_PARTITION_SUFFIX_PATTERN)}, 0)"
    levels = "array_remove(split(suffix, '/'), '')"
    return (
        files.withColumnRenamed("folder", "partition_folder")
        .drop("table_id")
        .transform(with_computed, suffix=suffix)
        .selectExpr(
            "*",
            "left(partition_folder, length(partition_folder) - length(suffix)) AS folder",
            f"transform({levels}, level -> substring_index(level, '=', 1)) AS partition_keys",
            f"transform({levels}, level -> substr(level, instr(level, '=') + 1)) AS partition_values",
        )
        .selectExpr(
            "*",
            f"{table_id_expr(files, "concat_ws('//', folder, partition_keys)")} AS table_id",
        )
        .drop("suffix")
    )
