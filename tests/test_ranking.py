"""Test ranks, running totals and lookup joins against plain Python on uniform and skewed keys."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, least, lit

from tallyhouse.operators import ranking, skew
from tests.compare import (
    as_multiset,
    largest_task_share,
    get_physical_plan,
    collect_rows,
)
from tests.samples import NAN, make_frame


@pytest.fixture
def scores(spark):
    """Return 3,000 rows in which a third of the scores are tied and a tenth are null."""
    rng = random.Random(1)
    values = [50] * 1000 + [None] * 300 + [rng.randint(-400, 400) for _ in range(1700)]
    return make_frame(
        spark, list(enumerate(values)), "id long, score long"
    ).repartition(5)


def test_cumulative_stats_match_brute_force(scores):
    rows = collect_rows(scores)
    values = sorted(score for _, score in rows if score is not None)

    def compute_expected_stats(score):
        if score is None:
            return len(values), len(rows), sum(values)
        at_or_above = values[bisect_left(values, score) :]
        return (
            len(values) - bisect_right(values, score),
            len(at_or_above),
            sum(at_or_above),
        )

    expected = [
        (*row, *compute_expected_stats(row[1]), len(rows), sum(values)) for row in rows
    ]
    assert as_multiset(ranking.with_cumulative_stats(scores, "score")) == as_multiset(
        expected
    )


def test_rank_by_distributes_tied_rows_across_tasks(scores, as_on_a_cluster):
    assert largest_task_share(ranking.rank_by(scores, "score", "rank")) < 0.25


def test_ties_share_a_rank_and_nan_ranks_last(spark):
    df = make_frame(
        spark, zip("abcde", [3.0, 3.0, 1.0, NAN, None]), "id string, score double"
    )
    ranks_df = ranking.rank_by(df, "score", "rank").select("id", "rank")
    assert dict(ranks_df.collect()) == {"a": 1, "b": 1, "c": 3, "d": 4, "e": 4}


def test_top_ranks_keep_all_ties_in_each_group(spark):
    rows = [
        ("x", 9),
        ("x", 7),
        ("x", 7),
        ("x", 7),
        ("x", 1),
        (None, 5),
        (None, None),
        (None, None),
    ]
    top_df = ranking.top_ranks(
        make_frame(spark, rows, "g string, v long"), "v", 2, "rank", by=["g"]
    )
    assert as_multiset(top_df) == {
        ("x", 9, 1): 1,
        ("x", 7, 2): 3,
        (None, 5, 1): 1,
        (None, None, 2): 2,
    }


def test_top_k_breaks_ties_by_key_and_treats_nulls_as_smallest(spark):
    df = make_frame(
        spark,
        [("b", 1), ("a", 1), (None, 1), ("c", None), ("d", -4)],
        "k string, v long",
    )
    assert [row.k for row in ranking.top_k(df, "v", 3, ["k"]).collect()] == [
        None,
        "a",
        "b",
    ]
    smallest_df = ranking.top_k(df, "v", 3, ["k"], smallest=True)
    assert [row.k for row in smallest_df.collect()] == ["c", "d", None]


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_row_numbers_are_consecutive_and_tasks_balanced_for_hot_key_with_duplicates(
    spark, as_on_a_cluster, hot_key
):
    rng = random.Random(2)
    rows = [(hot_key, 7)] * 1500 + [(hot_key, rng.randint(0, 99)) for _ in range(1000)]
    rows += [(f"k{rng.randint(0, 200)}", rng.randint(0, 9)) for _ in range(1500)]
    numbered_df = ranking.row_number_by_group(
        make_frame(spark, rows, "k string, v long").repartition(32),
        ["k"],
        [desc("v")],
        "n",
    )

    key_counts, expected = Counter(), []
    for key, value in sorted(rows, key=lambda row: -row[1]):
        key_counts[key] += 1
        expected.append((key, value, key_counts[key]))
    assert as_multiset(numbered_df) == as_multiset(expected)
    assert largest_task_share(numbered_df) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_non_broadcast_lookup_matches_null_safe_join(spark, as_on_a_cluster, how):
    keys = [None] * 600 + [1] * 600 + [2] * 600 + list(range(600))
    facts_df = make_frame(
        spark, [(key, 0) for key in keys], "k long, v long"
    ).repartition(32)
    labels_df = make_frame(
        spark, [(k, str(k)) for k in [None, *range(0, 900, 2)]], "k long, label string"
    )
    joined_df = skew.Lookup(labels_df, ["k"]).join(facts_df, how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert as_multiset(joined_df) == as_multiset(
        skew.null_safe_join(facts_df, labels_df, ["k"], how)
    )


def test_lookup_salts_hot_key(spark, as_on_a_cluster):
    facts_df = spark.range(6000, numPartitions=32).select(
        least("id", lit(3000)).alias("k")
    )
    labels_df = spark.range(4000).select(col("id").alias("k"), lit("label"))
    assert largest_task_share(skew.null_safe_join(facts_df, labels_df, ["k"])) > 0.5
    assert largest_task_share(skew.Lookup(labels_df, ["k"]).join(facts_df)) < 0.25


def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1KB"})
    small_df, large_df = (
        make_frame(spark, [(1, "x" * n)], "id long, text string") for n in (10, 5000)
    )
    assert skew.Lookup(small_df, ["id"]).broadcasts()
    assert not skew.Lookup(large_df, ["id"]).broadcasts()
    assert skew.Lookup(large_df, ["id"]).broadcasts("semi")


def test_lookup_is_sized_and_materialized_in_one_job(spark, settings):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "lookup")
    try:
        small_lookup, large_lookup = (
            skew.Lookup(spark.range(n), ["id"]) for n in (64, 65)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("lookup")) <= 2
    settings({"spark.sql.autoBroadcastJoinThreshold": "1KB"})
    assert small_lookup.broadcasts() and not large_lookup.broadcasts()


def test_lookup_detects_empty_input(spark):
    counts_df = spark.range(10).groupBy("id").count()
    for empty_df in (
        counts_df.limit(0),
        counts_df.filter("count > 1").join(counts_df.select("id"), "id"),
    ):
        assert skew.Lookup(empty_df, ["id"]).is_empty
    assert not skew.Lookup(make_frame(spark, [(None,)], "id string"), ["id"]).is_empty
