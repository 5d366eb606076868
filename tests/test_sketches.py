"""Test that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pytest

from tallyhouse.analysis import trends
from tallyhouse.functions.columns import text_columns
from tallyhouse.operators import sketches
from tallyhouse.plans.profiles import approx_frequent_values
from tallyhouse.plans.sales import approx_quartiles
from tallyhouse.plans.trends import (
    EXACT_DISTINCT_CUSTOMERS_SQL,
    approx_distinct_customers,
)
from tallyhouse.sources.dataset import order_lines
from tests.awkward import write_edge_case_dataset
from tests.compare import as_multiset, connect, collect_rows
from tests.samples import make_frame, make_line, lines_frame


@pytest.fixture(params=["sf0.1", "awkward"])
def data_dir(request, sample_dir, tmp_path):
    use_edge_cases = request.param == "awkward"
    return (
        write_edge_case_dataset(tmp_path)
        if use_edge_cases
        else sample_dir(request.param)
    )


def test_approx_quartiles_are_input_values_within_rank_error_bound(spark, data_dir):
    reference_sql = "SELECT category, list(sales) FROM order_lines GROUP BY 1"
    sales_by_category = dict(connect(data_dir).sql(reference_sql).fetchall())
    estimates = collect_rows(approx_quartiles(spark, data_dir))
    assert len(estimates) == len(sales_by_category)
    for category, n, *quartiles in estimates:
        values = sorted(
            value for value in sales_by_category[category] if value is not None
        )
        assert n == len(values)
        for probability, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert estimate in values
            assert bisect_left(values, estimate) <= (probability + 0.001) * n + 1
            assert bisect_right(values, estimate) >= (probability - 0.001) * n - 1


def test_approx_quantiles_preserve_precision_and_return_null_for_all_null_groups(spark):
    max_decimal = Decimal("99999999999999.9999")
    schema = "g string, v decimal(18,4), w double"
    df = make_frame(spark, [("a", max_decimal, 0.1), ("b", None, None)], schema)
    medians_df = sketches.approx_quantiles(df, ["g"], "v", {"median": 0.5})
    assert as_multiset(medians_df) == as_multiset(
        [("a", 1, max_decimal), ("b", 0, None)]
    )
    assert collect_rows(sketches.approx_quantiles(df, [], "w", {"median": 0.5})) == [
        (1, 0.1)
    ]


def test_frequent_values_include_all_heavy_hitters_and_exclude_rare_values(
    spark, data_dir
):
    estimates = approx_frequent_values(spark, data_dir).collect()
    for name in text_columns(order_lines(spark, data_dir)):
        reference_sql = f"SELECT {name}, count(*) FROM order_lines WHERE {name} IS NOT NULL GROUP BY 1"
        counts = Counter(dict(connect(data_dir).sql(reference_sql).fetchall()))
        n = counts.total()
        estimates_by_value = {
            row.value: row for row in estimates if row.column_name == name
        }
        assert {value for value, count in counts.items() if count >= 0.01 * n} <= set(
            estimates_by_value
        )
        for value, row in estimates_by_value.items():
            assert row.n_values == n
            assert counts[value] >= 0.005 * n
            assert abs(row.estimated_count - counts[value]) <= 0.001 * n


def test_frequent_values_threshold_is_relative_to_non_null_count(spark):
    df = spark.range(300_000, numPartitions=5).selectExpr(
        "IF(id % 10000 = 0, 'rare', NULL) AS sparse", "CAST(NULL AS STRING) AS blank"
    )
    assert collect_rows(sketches.frequent_values(df)) == [("sparse", "rare", 30, 30)]


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_rows = connect(data_dir).sql(EXACT_DISTINCT_CUSTOMERS_SQL).fetchall()
    exact_counts = {period: counts for period, *counts in exact_rows}
    estimates = collect_rows(approx_distinct_customers(spark, data_dir))
    assert len(estimates) == len(exact_counts)
    for period, n_lines, *distinct_counts in estimates:
        assert n_lines == exact_counts[period][0]
        assert distinct_counts == pytest.approx(
            exact_counts[period][1:], rel=0.05, abs=2
        )


def test_monthly_summaries_are_mergeable_across_batches(spark):
    first_batch = [make_line(customer_id="c1"), make_line(customer_id="")]
    second_batch = [
        make_line(customer_id="c1", order_date="4/1/2021"),
        make_line(customer_id=None, order_id="o2"),
    ]
    summaries = [
        trends.build_monthly_summaries(lines_frame(spark, rows))
        for rows in (first_batch, second_batch)
    ]
    assert as_multiset(
        trends.estimate_distinct_by_period(summaries[0].union(summaries[1]))
    ) == as_multiset(
        [
            ("2021-03", 3, 2, 2),
            ("2021-04", 1, 1, 1),
            ("2021", 4, 2, 2),
            ("all", 4, 2, 2),
        ]
    )
