"""Tests for functional dependency profiling: correctness against brute force and shuffle volume."""

from collections import Counter, defaultdict
from itertools import permutations

import pytest

from tallyhouse.operators import dependencies
from tests.compare import collect_rows, shuffled_by


def brute_force_dependency(rows, determinant, dependent):
    counts_by_key = defaultdict(Counter)
    for row in rows:
        if row[determinant] is not None:
            counts_by_key[row[determinant]][row[dependent]] += 1
    n_rows = sum(counts.total() for counts in counts_by_key.values())
    n_consistent = sum(max(counts.values()) for counts in counts_by_key.values())
    n_conflicting = sum(len(counts) > 1 for counts in counts_by_key.values())
    strength = n_consistent / n_rows if n_rows else None
    return n_rows, len(counts_by_key), n_conflicting, n_rows - n_consistent, strength


@pytest.mark.parametrize("block_bytes", [60_000, 10**9])
def test_counts_are_exact_for_any_block_size(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(dependencies, "BLOCK_BYTES", block_bytes)
    df = spark.range(0, 6000, 1, 3).selectExpr(
        "string(id div 2) AS `order.id`",
        "CASE WHEN id % 3 = 0 THEN 'counter' WHEN id % 7 > 0 THEN string(id % 400) END AS buyer",
        "IF(id % 2 = 0, NULL, string(id % 901)) AS product",
        "array('', ' ', 'é', 'É', NULL)[int(id % 5)] AS label",
        "string(NULL) AS unfilled",
    )
    actual = collect_rows(dependencies.column_dependencies(df, df.columns))
    rows = df.collect()
    assert sorted(actual) == sorted(
        (*pair, *brute_force_dependency(rows, *pair))
        for pair in permutations(df.columns, 2)
    )


def test_value_pairs_are_not_shuffled_individually(spark):
    label_exprs = [f"string(id % {n}) AS label_{n}" for n in range(2, 9)]
    df = spark.range(20_000).selectExpr("string(id) AS id", *label_exprs)
    with shuffled_by(spark) as shuffle_metrics:
        dependencies.column_dependencies(df, df.columns).collect()
    assert 0 < shuffle_metrics["rows"] < 20_000


def test_duplicate_projected_rows_are_shuffled_once(spark):
    label_exprs = [
        f"nullif(string(pmod(xxhash64(id, {n}), 3)), '0') AS label_{n}"
        for n in range(5)
    ]
    df = spark.range(0, 60_000, 1, 1).selectExpr(*label_exprs)
    with shuffled_by(spark) as shuffle_metrics:
        actual = collect_rows(dependencies.column_dependencies(df, df.columns))
    rows = [row.asDict() for row in df.collect()]
    assert sorted(actual) == sorted(
        (*pair, *brute_force_dependency(rows, *pair))
        for pair in permutations(df.columns, 2)
    )
    assert 0 < shuffle_metrics["bytes"] < 60_000


def test_fully_aggregated_keys_are_not_reshuffled(spark):
    df = spark.range(20_000).selectExpr("string(id) AS id", "string(-id) AS other_id")
    with shuffled_by(spark) as shuffle_metrics:
        actual = collect_rows(dependencies.column_dependencies(df, df.columns))
    assert [row[2:] for row in actual] == [(20_000, 20_000, 0, 0, 1.0)] * 2
    assert 0 < shuffle_metrics["rows"] < 1.5 * 20_000


def test_aggregates_long_low_cardinality_names_instead_of_short_unique_ids(spark):
    df = spark.range(20_000).selectExpr(
        "string(id) AS id", "lpad(id % 50, 40, '0') AS name"
    )
    with shuffled_by(spark) as shuffle_metrics:
        dependencies.column_dependencies(df, df.columns).collect()
    assert 0 < shuffle_metrics["rows"] < 2_000


def test_empty_input_returns_zero_counts(spark):
    df = spark.createDataFrame([], "a string, b string")
    actual = collect_rows(dependencies.column_dependencies(df, df.columns))
    assert sorted(actual) == [
        ("a", "b", 0, 0, 0, 0, None),
        ("b", "a", 0, 0, 0, 0, None),
    ]
