"""Similar pairs, connected components and near-duplicate removal based on the Jaccard self-join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from lakesift.functions.sql import aliased_columns
from lakesift.llm.jaccard import index
from lakesift.llm.jaccard.prefixes import shared_prefixes, compute_shingle_stats
from lakesift.llm.jaccard.threshold import Threshold
from lakesift.llm.jaccard.tiles import (
    SETS_PER_TILE,
    assign_tiles,
    build_tiles,
    find_links_between_tiles,
    find_links_within_tiles,
)
from lakesift.llm.key_filter import KeyBloomFilter
from lakesift.llm.shingles import SHINGLE_WORDS
from lakesift.llm.texts import select_id_and_text, sanitize_text
from lakesift.operators.components import connected_components
from lakesift.operators.joins import join_summary
from lakesift.storage.workspace import materialize

DEFAULT_SIMILARITY_THRESHOLD = 0.75

_SET_KEY = ["digest", "size"]
# Null-safe join key that distinguishes rows sharing an id and sorts null ids last.
_ROW_KEY = "struct(doc_id IS NULL AS unnamed, doc_id, text_hash) AS row_key"


class JaccardJoin:
    """Links documents whose sets of word shingles have at least the given Jaccard similarity.

    The threshold is inclusive. A text that is null or has no words is never linked. Each row is a separate
    document, even if its id is null or shared with a different text, but rows with the same id and text count as
    one document. Other columns are ignored, and empty input gives an empty result. The constructor eagerly runs
    the counting passes and materializes the index in the shared directory.
    """

    def __init__(
        self,
        docs: DataFrame,
        *,
        width: int = SHINGLE_WORDS,
        similarity: float = DEFAULT_SIMILARITY_THRESHOLD,
        tile_sets: int = SETS_PER_TILE,
    ):
        self._docs = docs
        self._threshold = Threshold.of(similarity)
        texts_df = _with_text_hash(docs)
        shingle_stats = compute_shingle_stats(texts_df, width)
        self._rows = shingle_stats.rows.selectExpr("*", _ROW_KEY)
        prefixes_df = shared_prefixes(texts_df, shingle_stats, width, self._threshold)
        prefixes_df = materialize(
            prefixes_df.withColumn("node", monotonically_increasing_id())
        )
        self._sets = materialize(assign_tiles(prefixes_df, tile_sets))
        self._entries = materialize(index.cross_tile_postings(self._sets))

        multi_set_tiles_df = (
            self._sets.groupBy("tile").count().where("count > 1").select("tile")
        )
        members_df = self._sets.join(
            multi_set_tiles_df.union(self._entries.select("tile")).distinct(),
            "tile",
            "left_semi",
        )
        members_df = materialize(
            members_df.join(self._representatives(), _SET_KEY).select(
                *_SET_KEY, "node", "tile", "row_key"
            )
        )
        candidate_texts_df = KeyBloomFilter(members_df.select("row_key")).narrow(
            texts_df.selectExpr("*", _ROW_KEY)
        )
        self._tiles = materialize(build_tiles(candidate_texts_df, members_df, width))

    def members(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``representative_id`` (smallest id with the same set)."""
        return _with_duplicate_groups(
            self._rows.withColumn("component", lit(None).cast("bigint"))
        ).selectExpr(
            "doc_id", "size AS n_shingles", "keeper.doc_id AS representative_id"
        )

    def pairs(self) -> DataFrame:
        """Return each similar pair of representatives once, as ``left_id``, ``right_id`` and ``similarity``.

        A large group of near-duplicates produces very many pairs; :meth:`components` avoids enumerating them.
        """
        postings_df = self._entries.withColumn("component", col("tile"))
        links_df = self._links(
            index.find_candidate_tile_pairs(postings_df, postings_df, self._threshold),
            spanning=False,
        )
        left_df = self._sets.join(self._representatives(), _SET_KEY).select(
            "node", "row_key.doc_id", "size"
        )
        right_df = left_df.toDF("other_node", "other_id", "other_size")
        pairs_df = links_df.join(left_df, "node").join(right_df, "other_node")
        sorted_ids = "array_sort(array(doc_id, other_id))"
        return pairs_df.selectExpr(
            f"{sorted_ids}[0] AS left_id",
            f"{sorted_ids}[1] AS right_id",
            "overlap / (size + other_size - overlap) AS similarity",
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size``.

        ``component_id`` is the smallest id in the connected component.
        """
        return self._linked_groups().selectExpr(
            "doc_id",
            "size AS n_shingles",
            "keeper.doc_id AS component_id",
            "group_size AS component_size",
        )

    def survivors(self) -> DataFrame:
        """Return the row with the smallest id in each component, preserving all columns regardless of name.

        Only rows in components with more than one row are shuffled.
        """
        duplicates_df = materialize(
            self._linked_groups().where("group_size > 1").select("row_key", "keeper")
        )
        rows_df = _with_text_hash(self._docs, struct("*").alias("row")).selectExpr(
            "row", _ROW_KEY
        )
        rows_df = KeyBloomFilter(duplicates_df.select("row_key")).mark(
            rows_df, "contested"
        )
        deduplicated_df = rows_df.where("contested").dropDuplicates(["row_key"])
        dropped_keys_df = (
            duplicates_df.where("row_key != keeper").select("row_key").distinct()
        )
        deduplicated_df = deduplicated_df.join(dropped_keys_df, "row_key", "left_anti")
        return (
            rows_df.where("NOT contested")
            .select("row.*")
            .union(deduplicated_df.select("row.*"))
        )

    def _representatives(self) -> DataFrame:
        return self._rows.groupBy(*_SET_KEY).agg(
            *aliased_columns(row_key="min(row_key)")
        )

    def _links(self, tile_pairs_df: DataFrame, *, spanning: bool) -> DataFrame:
        intra_tile_links_df = find_links_within_tiles(
            self._tiles, self._threshold, spanning=spanning
        )
        return intra_tile_links_df.union(
            find_links_between_tiles(
                self._tiles, tile_pairs_df, self._threshold, spanning=spanning
            )
        )

    def _linked_groups(self) -> DataFrame:
        """Build initial components with a linear number of comparisons, then probe only across different components."""
        hub_pairs_df = index.hub_pairs(self._entries)
        initial_components_df = connected_components(
            self._links(hub_pairs_df, spanning=True).drop("overlap")
        )
        sets_df = materialize(
            _merge_components(
                self._sets.selectExpr(*_SET_KEY, "node", "node AS component"),
                initial_components_df,
            )
        )
        postings_df = materialize(
            self._entries.join(sets_df.select("node", "component"), "node")
        )
        remaining_pairs_df = index.find_candidate_tile_pairs(
            index.postings_outside_largest_component(postings_df),
            postings_df,
            self._threshold,
        ).subtract(hub_pairs_df)
        extra_links_df = find_links_between_tiles(
            self._tiles, remaining_pairs_df, self._threshold, spanning=True
        )
        nodes_df = sets_df.select("node", "component")
        extra_links_df = extra_links_df.join(nodes_df, "node").join(
            nodes_df.toDF("other_node", "other_component"), "other_node"
        )
        sets_df = _merge_components(
            sets_df,
            connected_components(extra_links_df.select("component", "other_component")),
        )
        return _with_duplicate_groups(
            materialize(
                join_summary(self._rows, sets_df.drop("node"), _SET_KEY, "left")
            )
        )


def _with_text_hash(docs: DataFrame, *extra_columns) -> DataFrame:
    return select_id_and_text(
        docs, xxhash64(sanitize_text()).alias("text_hash"), *extra_columns
    )


def _merge_components(sets_df: DataFrame, components_df: DataFrame) -> DataFrame:
    merged_df = join_summary(
        sets_df, components_df.toDF("component", "merged_into"), ["component"], "left"
    )
    return merged_df.withColumn("component", coalesce("merged_into", "component")).drop(
        "merged_into"
    )


def _with_duplicate_groups(df: DataFrame) -> DataFrame:
    """Add the ``keeper`` and ``group_size`` of each row's component, or of its shingle set if it has no component."""
    group_key_expr = """CASE WHEN component IS NOT NULL THEN array(-1, component)
                    WHEN size > 0 THEN array(size, digest)
                    ELSE array(0, doc_id, text_hash) END AS group_key"""
    df = df.selectExpr("*", group_key_expr)
    groups_df = df.groupBy("group_key").agg(
        *aliased_columns(keeper="min(row_key)", group_size="count(*)")
    )
    return join_summary(df, groups_df, ["group_key"])
