"""Test column profiles and exact quantiles against NumPy and manually computed values."""

import numpy as np
import pytest

from tallyhouse.operators import profiling
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.plans.profiles import sample_rows
from tallyhouse.sources.dataset import order_lines
from tests.compare import as_multiset, collect_rows
from tests.samples import NAN, make_frame


def test_quartiles_are_interpolated_and_skip_missing_values(spark):
    df = make_frame(
        spark, [(v, None) for v in (1.0, 2.0, 4.0, 10.0, NAN, None)], "a double, b long"
    )
    summary = {row.column_name: row for row in profiling.describe_numeric(df).collect()}
    std = np.std([1, 2, 4, 10], ddof=1)
    assert summary["a"][1:] == pytest.approx((4, 4.25, std, 1, 1.75, 3, 5.5, 10))
    assert summary["b"][1:] == (0, *[None] * 7)


@pytest.mark.parametrize("n", [1, 2, 3999, 4000, 30_001])
def test_quantiles_are_exact_for_any_distribution(spark, as_on_a_cluster, n):
    rng = np.random.default_rng(n)
    columns = {
        "heavy_tail": rng.lognormal(0, 3, n),
        "ascending": np.arange(n, dtype=float),
        "mostly_tied": np.where(rng.random(n) < 0.5, 0.0, rng.normal(size=n)),
        "two_values": (np.arange(n) % 2).astype(float),
    }
    df = make_frame(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    probabilities = {
        "low": 0.0,
        "p25": 0.25,
        "p50": 0.5,
        "close": 0.5001,
        "p99": 0.99,
        "high": 1.0,
    }
    result = exact_quantiles(df.repartition(7), list(columns), probabilities).collect()
    assert len(result) == len(columns)
    for name, *actual in result:
        assert actual == pytest.approx(
            np.quantile(columns[name], list(probabilities.values())), 1e-12
        )


def test_text_mode_breaks_ties_by_lowest_code_point(spark):
    values = ["b", "a", "Z"] * 2 + [None] * 3 + [""]
    df = make_frame(
        spark, [(value, None) for value in values], "t string, blank string"
    )
    assert as_multiset(profiling.describe_text(df)) == as_multiset(
        [("t", 7, 4, "Z", 2), ("blank", 0, 0, None, None)]
    )


def test_describe_handles_arbitrary_column_names_and_types(spark):
    df = make_frame(
        spark, [(1.5, "x", True)], "`unit.price` double, count string, value boolean"
    )
    summary_df = profiling.describe(df).select("column_name", "kind", "mean", "top")
    assert as_multiset(summary_df) == as_multiset(
        [
            ("unit.price", "numeric", 1.5, None),
            ("count", "text", None, "x"),
            ("value", "other", None, None),
        ]
    )
    assert collect_rows(profiling.describe(df.select("value")).select("kind")) == [
        ("other",)
    ]


def test_single_nonconforming_value_widens_inferred_type(spark):
    rows = [
        ("1", "1", "TRUE", "1", None, "1"),
        (" 2 ", "2e3", "false", "2,5", None, "9" * 19),
    ]
    df = make_frame(spark, rows, ", ".join(f"{name} string" for name in "abcdef"))
    inferred_types = [row.inferred_type for row in profiling.infer_types(df).collect()]
    assert inferred_types == [
        "bigint",
        "double",
        "boolean",
        "string",
        "double",
        "double",
    ]


def test_head_and_tail_overlap_on_small_table(spark):
    df = make_frame(spark, [(2,), (None,), (2,)], "v long")
    assert collect_rows(profiling.head_and_tail(df, ["v"], n=2)) == [
        ("head", 1, None),
        ("head", 2, 2),
        ("tail", 1, 2),
        ("tail", 2, 2),
    ]


def test_sample_rows_returns_ten_rows_from_source_table(spark, sample_dir):
    sample = as_multiset(sample_rows(spark, sample_dir("sf0.001")))
    assert sample.total() == 10
    assert sample <= as_multiset(order_lines(spark, sample_dir("sf0.001")))


def test_quantiles_are_exact_across_many_sorted_partitions(spark):
    squares_df = spark.range(0, 20_000, 1, 70).selectExpr("id * id AS square")
    actual = exact_quantiles(squares_df, ["square"], {"p25": 0.25, "p50": 0.5}).first()
    assert actual[1:] == tuple(np.quantile(np.arange(20_000) ** 2, [0.25, 0.5]))
