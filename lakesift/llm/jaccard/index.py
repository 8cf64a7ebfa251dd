"""The inverted index over set prefixes, and the generation of candidate tile pairs from it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakesift.functions.sql import aliased_columns
from lakesift.llm.jaccard.threshold import Threshold
from lakesift.operators.joins import join_summary


def cross_tile_postings(sets_df: DataFrame) -> DataFrame:
    """Return the postings of terms that span multiple tiles; other terms are handled within their tile.

    A posting list's ``hub`` is the tile where the term has its lowest position, which holds its most typical set.
    """
    postings_df = sets_df.selectExpr(
        "*", "posexplode(terms) AS (step, term)"
    ).selectExpr("term", "size", "first_position + step AS position", "node", "tile")
    terms_df = postings_df.groupBy("term").agg(
        *aliased_columns(hub="min_by(tile, position)", crosses="min(tile) != max(tile)")
    )
    return join_summary(
        postings_df, terms_df.where("crosses").drop("crosses"), ["term"]
    )


def hub_pairs(postings_df: DataFrame) -> DataFrame:
    """Pair each tile with its terms' hubs. This gives at most one pair per posting, yet connects most components."""
    return _distinct_tile_pairs(postings_df, "tile", "hub")


def postings_outside_largest_component(postings_df: DataFrame) -> DataFrame:
    """Return the postings outside each term's largest ``component``. Every missing link has an endpoint among them."""
    counts_df = postings_df.groupBy("term", "component").count()
    largest_df = counts_df.groupBy("term").agg(
        *aliased_columns(largest="max(struct(count, component)).component")
    )
    return (
        join_summary(postings_df, largest_df, ["term"])
        .where("component != largest")
        .drop("largest")
    )


def find_candidate_tile_pairs(
    probes_df: DataFrame, postings_df: DataFrame, threshold: Threshold
) -> DataFrame:
    """Return the tile pairs in which a probe set may be similar to an indexed set from another ``component``.

    Applies a positional filter: from the first term two sets share, each must have enough terms left to reach the
    required overlap. That overlap is constant within a block of equal-sized sets, so a probe checks only the
    block's sorted positions, and postings past the last feasible position are never joined.
    """
    probes_df, postings_df = _first_posting_per_tile(
        probes_df
    ), _first_posting_per_tile(postings_df)
    postings_df = postings_df.toDF(
        "term", *(f"listed_{name}" for name in postings_df.columns[1:])
    )
    blocks_df = postings_df.groupBy("term", "listed_size").agg(
        *aliased_columns(positions="sort_array(collect_set(listed_position))")
    )
    min_overlap = threshold.required_overlap("size", "listed_size")
    feasible_positions_df = (
        probes_df.join(blocks_df, "term")
        .where(
            f"position <= size - {min_overlap} AND positions[0] <= listed_size - {min_overlap}"
        )
        .groupBy("term", "listed_size", "positions", "tile", "component")
        .agg(*aliased_columns(last_position=f"max(listed_size - {min_overlap})"))
        .withColumn(
            "listed_position",
            expr("explode(filter(positions, place -> place <= last_position))"),
        )
    )
    candidates_df = feasible_positions_df.join(
        postings_df, ["term", "listed_size", "listed_position"]
    )
    return _distinct_tile_pairs(
        candidates_df.where("(component = listed_component) IS NOT TRUE"),
        "tile",
        "listed_tile",
    )


def _first_posting_per_tile(postings_df: DataFrame) -> DataFrame:
    """Reduce a tile's postings in each block to the earliest one. ``component`` is null if their components differ."""
    return postings_df.groupBy("term", "size", "tile").agg(
        *aliased_columns(
            position="min(position)",
            component="IF(min(component) = max(component), min(component), NULL)",
        )
    )


def _distinct_tile_pairs(
    df: DataFrame, left_column: str, right_column: str
) -> DataFrame:
    pairs_df = df.selectExpr(
        f"least({left_column}, {right_column}) AS tile",
        f"greatest({left_column}, {right_column}) AS other_tile",
    )
    return pairs_df.where("tile != other_tile").distinct()
