"""Exact deduplication by progressive refinement, using only DataFrame operations.

Documents are grouped by length, then by a hash of their prefix, and only those that collide on both have their
full content hashed. The first two steps use twelve bytes per document. The remaining candidate keys are passed
to the second scan as a Bloom filter, so no text is shuffled just to establish that it is unique.

Texts are compared byte for byte, and null equals empty. Among duplicates, the row with the largest ``doc_id`` is
kept; a null id ranks lowest, and exactly one of the rows with the same id and text is kept.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakesift.functions.sql import identifier, aliased_columns
from lakesift.llm.key_filter import KeyBloomFilter
from lakesift.operators.joins import join_summary
from lakesift.storage.workspace import materialize

PREFIX_BYTES = 256

_FULL_HASH = "unhex(sha2(content, 256))"


def find_exact_duplicates(
    docs: DataFrame, *, carry: Sequence[str] = (), prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, its group's ``keep_id`` and ``group_size``, ``kept`` and the ``carry`` columns.

    Identical rows each count toward ``group_size``. Other columns are ignored, and empty input gives an empty result.
    """
    flagged_df = _flag_duplicate_candidates(docs, ["doc_id", *carry], prefix_bytes)
    hashed_df = materialize(
        flagged_df.selectExpr(
            "row",
            f"IF(contested, {_FULL_HASH}, NULL) AS full_hash",
            "struct(row.doc_id, monotonically_increasing_id() AS row_no) AS rank",
        )
    )
    candidates_df = hashed_df.where("full_hash IS NOT NULL")
    groups_df = candidates_df.groupBy("full_hash").agg(
        *aliased_columns(winner="max(rank)", group_size="count(*)")
    )
    unique_df = hashed_df.where("full_hash IS NULL").selectExpr(
        "*", "rank AS winner", "1L AS group_size"
    )
    return (
        join_summary(candidates_df, groups_df, ["full_hash"])
        .unionByName(unique_df)
        .selectExpr(
            "row.doc_id",
            "winner.doc_id AS keep_id",
            "group_size",
            "rank.row_no = winner.row_no AS kept",
            *(f"row.{identifier(name)}" for name in carry),
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, *, prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, preserving all columns regardless of name.

    Only duplicate candidates are shuffled, and map-side aggregation first reduces each group to one row per task.
    """
    flagged_df = _flag_duplicate_candidates(docs, docs.columns, prefix_bytes)
    groups = flagged_df.where("contested").groupBy(expr(_FULL_HASH))
    deduplicated_df = groups.agg(
        *aliased_columns(row="max_by(row, struct(row.doc_id))")
    )
    return (
        flagged_df.where("NOT contested")
        .select("row.*")
        .union(deduplicated_df.select("row.*"))
    )


def _flag_duplicate_candidates(
    docs: DataFrame, columns: Sequence[str], prefix_bytes: int
) -> DataFrame:
    """Return each ``row`` and its ``content``, flagged ``contested`` unless its length or prefix proves it unique."""
    keyed_df = docs.selectExpr(
        f"struct({', '.join(map(identifier, columns))}) AS row",
        "binary(coalesce(string(text), '')) AS content",
    ).selectExpr(
        "*",
        "length(content) AS length",
        f"xxhash64(substring(content, 1, {prefix_bytes})) AS prefix_hash",
    )
    keys_df = materialize(keyed_df.select("length", "prefix_hash"))
    same_length_df = join_summary(
        keys_df, _duplicate_keys(keys_df, "length"), ["length"], "left_semi"
    )
    return KeyBloomFilter(
        _duplicate_keys(same_length_df, "length", "prefix_hash")
    ).mark(keyed_df, "contested")


def _duplicate_keys(df: DataFrame, *key: str) -> DataFrame:
    return df.groupBy(*key).count().where("count > 1").select(*key)
