"""Test the distributed operators against brute-force results, with partitions left uncoalesced as on a cluster."""

import collections
import itertools
import random

import numpy as np
import pytest

from lakesift.functions.sql import aliased_columns
from lakesift.operators.components import connected_components
from lakesift.operators.joins import join_summary
from lakesift.operators.running import with_exclusive_cumsum_by_range
from lakesift.operators.similar_sets import group_similar_sets
from lakesift.storage.workspace import create_small_dataframe
from tests.helpers import sort_rows, get_query_plan, rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(5)
    chain = rng.sample(range(200), 200)
    edges = [*itertools.pairwise(chain), *((399, leaf) for leaf in range(300, 400))]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(110)]
    with settings(spark, NO_COALESCE_CONF):
        actual = rows(
            connected_components(create_small_dataframe(spark, edges, "a int, b int"))
        )
    labels = reference_connected_components(range(600), edges)
    assert actual == sort_rows(
        (node, label) for node, label in labels.items() if node != label
    )


@pytest.mark.parametrize("rare_holders", [0, 4, 1000])
def test_similar_sets_match_all_pairs_jaccard_comparison(
    spark, monkeypatch, rare_holders
):
    monkeypatch.setattr("lakesift.operators.similar_sets._CLASSES_PER_TILE", 4)
    monkeypatch.setattr("lakesift.operators.similar_sets._ITEMS_AT_ONCE", 5)
    rng = random.Random(11)
    sets = [set(), set(), {"x"}, {"x"}]
    for _ in range(120):
        start = rng.randrange(0, 40, 4)
        core_items = {f"c{item}" for item in range(start, start + rng.randint(3, 9))}
        sets.append(
            core_items | {f"r{rng.randrange(60)}" for _ in range(rng.randrange(4))}
        )
    similar_pairs = [
        (left, right)
        for left, right in itertools.permutations(range(len(sets)), 2)
        if sets[left]
        and 10 * len(sets[left] & sets[right]) >= 7 * len(sets[left] | sets[right])
    ]
    records = [(str(index), list(items)) for index, items in enumerate(sets)]
    members_df = create_small_dataframe(
        spark, records, "member_id string, items array<string>"
    )

    actual = sorted(
        group_similar_sets(members_df, 70, rare_holders).collect(),
        key=lambda row: int(row.member_id),
    )

    neighbor_counts = collections.Counter(left for left, _ in similar_pairs)
    assert [row.close_members for row in actual] == [
        neighbor_counts[index] for index in range(len(sets))
    ]
    families = [row.family for row in actual]
    assert [families.index(family) for family in families] == list(
        reference_connected_components(range(len(sets)), similar_pairs).values()
    )


def test_schema_variants_are_counted_without_enumerating_pairs(spark):
    items_expr = "array('a', 'b', 'c', 'd', 'e', 'f', concat('own', id))"
    members_df = spark.range(20_000).selectExpr(
        "string(id) AS member_id", f"{items_expr} AS items"
    )
    result_df = (
        group_similar_sets(members_df, 70).groupBy("close_members", "family").count()
    )
    assert rows(result_df, "close_members", "count") == [(19_999, 20_000)]


def test_counts_are_exact_for_thousands_of_optional_column_combinations(spark):
    rng = random.Random(12)
    membership = np.array(
        [rng.sample([1] * 5 + [0] * 15, 20) for _ in range(5000)], np.float32
    )
    shared_columns = [f"shared{number}" for number in range(30)]
    records = [
        (str(index), [*shared_columns, *map(str, np.flatnonzero(row))])
        for index, row in enumerate(membership)
    ]
    result_df = group_similar_sets(
        create_small_dataframe(spark, records, "member_id string, items array<string>"),
        80,
    )
    # With 30 shared columns, having two of the five optional ones in common gives a Jaccard similarity of 32/38.
    neighbor_counts = (membership @ membership.T >= 2).sum(axis=1) - 1
    assert dict(rows(result_df, "int(member_id)", "close_members")) == dict(
        enumerate(neighbor_counts)
    )
    assert result_df.select("family").distinct().count() == 1


def test_cumulative_sum_carries_across_range_partitions(spark):
    records = [
        (number % 7 // 5, f"k{number:03d}", number % 11) for number in range(300)
    ]
    df = create_small_dataframe(spark, records, "owner int, key string, weight int")
    with settings(spark, NO_COALESCE_CONF):
        result_df = with_exclusive_cumsum_by_range(
            df, "weight", name="earlier", group="owner", order="key"
        )
    expected = [
        (key, sum(w for o, k, w in records if o == owner and k < key))
        for owner, key, _ in records
    ]
    assert rows(result_df, "key", "earlier") == sort_rows(expected)


def test_join_summary_splits_skewed_key(spark, capsys):
    df = spark.range(0, 60_000, 1, 6).selectExpr(
        "IF(id % 3 > 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_conf):
        joined_df = join_summary(
            df, df.groupBy("key").agg(*aliased_columns(holders="count(*)")), ["key"]
        )
        assert collections.Counter(row.holders for row in joined_df.collect()) == {
            40_001: 40_001,
            1: 19_999,
        }
    assert "skew=true" in get_query_plan(joined_df, capsys)
