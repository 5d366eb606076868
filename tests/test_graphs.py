"""Tests for connected components and frequent item pairs against brute-force implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tallyhouse.operators.baskets import find_frequent_pairs
from tallyhouse.operators.components import connected_components, group_by_shared_keys
from tallyhouse.sources.scratch import checkpoint
from tests.compare import assert_same_rows, collect_rows
from tests.samples import make_frame


def brute_force_groups(memberships):
    items_by_key = {}
    for item, key in memberships:
        if item is not None and key is not None:
            items_by_key.setdefault(key, set()).add(item)
    group_by_item = {}
    for items in items_by_key.values():
        merged = items.union(*(group_by_item.get(item, ()) for item in items))
        group_by_item.update(dict.fromkeys(merged, merged))
    return {item: min(group) for item, group in group_by_item.items() if len(group) > 1}


def test_groups_match_brute_force_for_chains_hubs_and_isolated_nodes(spark):
    rng = random.Random(3)
    chain = [
        (f"chain{i + step:04d}", f"link{i}") for i in range(600) for step in (0, 1)
    ]
    hub = [(f"spoke{i}", "hub") for i in range(500)]
    random_edges = [
        (f"item{rng.randrange(400)}", f"key{rng.randrange(400)}") for _ in range(400)
    ]
    memberships = [
        *chain,
        *hub,
        *random_edges * 2,
        (None, "hub"),
        ("a", None),
        ("b", None),
    ]
    groups_df = group_by_shared_keys(
        make_frame(spark, memberships, "item string, key string"), "item", "key"
    )
    assert sorted(collect_rows(groups_df)) == sorted(
        brute_force_groups(memberships).items()
    )


def test_connected_components_converges_on_long_chain(spark):
    edges_df = spark.range(100_000).selectExpr("id AS a", "id + 1 AS b")
    assert collect_rows(connected_components(edges_df).groupBy("group_id").count()) == [
        (0, 100_001)
    ]


def test_groups_match_brute_force_without_broadcast_joins(spark, as_on_a_cluster):
    hub = [(i, 0) for i in range(300)]
    memberships = hub + [(299 + i // 2, 1 + (i - 1) // 2) for i in range(9)]
    groups_df = group_by_shared_keys(
        make_frame(spark, memberships, "item long, key long"), "item", "key"
    )
    assert sorted(collect_rows(groups_df)) == sorted(
        brute_force_groups(memberships).items()
    )


def brute_force_pairs(baskets):
    item_counts = Counter(item for items in baskets for item in items)
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    return [
        (
            a,
            b,
            n,
            item_counts[a],
            item_counts[b],
            n * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), n in pair_counts.items()
        if n > 1
    ]


@pytest.mark.parametrize("min_ordinary_size", [1, 30, 1000])
def test_pairs_are_independent_of_oversized_basket_threshold(spark, min_ordinary_size):
    rng = random.Random(4)
    sizes = [rng.randint(1, 5) for _ in range(150)] + [20, 40, 60, 90]
    baskets = [rng.sample(range(120), size) for size in sizes]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    baskets_df = make_frame(
        spark, [*rows, *rows[:50], (None, 1), (None, 2), (1, None)], "b long, i long"
    )
    pairs_df = find_frequent_pairs(baskets_df, "b", "i", min_ordinary_size)
    assert_same_rows(collect_rows(pairs_df), brute_force_pairs(baskets))


def test_basket_with_every_item_does_not_cause_pair_explosion(spark):
    """Enumerating all pairs in the oversized basket would produce five billion rows."""
    items_df = spark.range(100_000)
    baskets_df = items_df.selectExpr("-1L AS b", "id").union(
        items_df.selectExpr("id div 2", "id")
    )
    pairs_df = find_frequent_pairs(baskets_df, "b", "id")
    assert collect_rows(
        pairs_df.groupBy(pairs_df.item_b - pairs_df.item_a, "n_together").count()
    ) == [(1, 2, 50_000)]


def test_disjoint_oversized_basket_adds_no_candidate_pairs(spark, monkeypatch):
    candidate_counts = []

    def checkpoint_spy(df):
        if "n_ordinary" in df.columns:
            candidate_counts.append(df.count())
        return checkpoint(df)

    monkeypatch.setattr("tallyhouse.operators.baskets.checkpoint", checkpoint_spy)
    regular_df = spark.range(2000).selectExpr(
        "id div 5 AS b", "pmod(hash(id), 300L) AS i"
    )
    for baskets_df in (
        regular_df,
        regular_df.union(spark.range(1000, 1513).selectExpr("-1L", "id")),
    ):
        n_pairs = find_frequent_pairs(baskets_df, "b", "i").count()
    assert candidate_counts == [n_pairs, n_pairs]
