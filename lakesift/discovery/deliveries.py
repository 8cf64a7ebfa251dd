"""Detect resent and overlapping files that would produce duplicate output records."""

from pyspark.sql import DataFrame

from lakesift.functions.csv_text import is_blank
from lakesift.functions.sql import aliased_columns, with_computed
from lakesift.operators.components import connected_components
from lakesift.operators.joins import join_summary
from lakesift.sources.fileset import FileSet
from lakesift.sources.records import read_csv_rows
from lakesift.storage.workspace import materialize

_HEX_DIGITS_PER_WORD = 15


def find_duplicate_files(files: FileSet, arrival_column: str) -> DataFrame:
    """Find files with identical sequences of non-blank lines and mark the earliest in each group as the original.

    A file's fingerprint is the XOR of 240 bits of the SHA-256 of each numbered line. It is sensitive to line
    order but can be aggregated in any order, so no task needs to hold a whole file.
    """
    xor_exprs = ", ".join(
        f"bit_xor(bigint(conv(substr(digest, {1 + word_index * _HEX_DIGITS_PER_WORD}, {_HEX_DIGITS_PER_WORD}), 16, 10)))"
        for word_index in range(4)
    )
    fingerprints = materialize(
        files.ranked_lines("key", arrival_column, where=f"NOT {is_blank('line')}")
        .transform(with_computed, digest="sha2(concat(line_rank, ':', line), 256)")
        .groupBy("key", arrival_column)
        .agg(*aliased_columns(line_count="count(*)", fingerprint=f"array({xor_exprs})"))
    )
    duplicate_groups = (
        fingerprints.groupBy("fingerprint", "line_count")
        .agg(
            *aliased_columns(
                original=f"min(struct({arrival_column}, key)).key",
                group_size="count(*)",
            )
        )
        .where("group_size > 1")
    )
    return join_summary(
        fingerprints, duplicate_groups, ["fingerprint", "line_count"]
    ).selectExpr(
        "key", "original", "key = original AS is_original", "group_size", "line_count"
    )


def find_overlapping_files(files: FileSet) -> DataFrame:
    """Group CSV files that share a well-formed record, directly or transitively, and count the shared records.

    Each file containing a record is linked only to the file with the smallest key that contains it, so the edge
    count is linear rather than quadratic in the number of files. Records are shuffled as SHA-256 digests.
    """
    file_digests = materialize(
        read_csv_rows(files, "key")
        .groupBy("key", *aliased_columns(digest="unhex(sha2(line, 256))"))
        .agg(*aliased_columns(copies="count(*)"))
    )
    digest_stats = file_digests.groupBy("digest").agg(
        *aliased_columns(first_holder="min(key)", is_shared="count(*) > 1")
    )
    edges = materialize(
        join_summary(file_digests, digest_stats, ["digest"])
        .groupBy("key", "first_holder")
        .agg(
            *aliased_columns(
                records="sum(copies)",
                shared="count_if(is_shared)",
                held_first="count_if(key = first_holder)",
            )
        )
    )
    file_totals = edges.groupBy("key").agg(
        *aliased_columns(
            records="sum(records)",
            shared_records="sum(shared)",
            held_first="sum(held_first)",
        )
    )
    components = connected_components(
        edges.select("key", "first_holder")
    ).withColumnRenamed("node", "key")
    group_members = (
        files.of_format("csv")
        .files.select("key")
        .join(file_totals, "key", "left")
        .join(components, "key", "left")
        .fillna(0)
        .selectExpr("*", "coalesce(component, key) AS group_name")
    )
    group_totals = group_members.groupBy("group_name").agg(
        *aliased_columns(
            group_files="count(*)",
            group_records="sum(records)",
            group_distinct="sum(held_first)",
        )
    )
    return join_summary(group_members, group_totals, ["group_name"]).select(
        "key", "shared_records", *group_totals.columns
    )
