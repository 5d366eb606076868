"""Tests for customer and trend reports, using ten order lines with hand-computed results."""

from datetime import date

import pytest

from tallyhouse.analysis import customers, sales, trends
from tallyhouse.analysis.customers import ID_AND_NAME_KEYS, NAME_KEYS
from tests.compare import as_multiset, collect_rows
from tests.samples import make_frame, make_line, lines_frame


@pytest.fixture
def lines(spark):
    columns = (
        "order_id",
        "order_date",
        "customer_id",
        "customer_name",
        "city",
        "sales",
    )
    rows = [
        ("o1", "03/07/2021", "c1", "Ash", "Rome", 100),
        ("o1", "03/07/2021", "c1", "Ash", "Rome", 100),
        ("o2", "3/9/2021", "c1", "Ash", "Oslo", 50),
        ("o3", "11/8/2021", "c2", "Bo", "Rome", 300),
        ("o4", "12/25/2021", "c3", "Ash", "Lima", 50),
        ("o5", "12/25/2021", "c4", "Cy", "Lima", 20),
        ("o6", "12/25/2021", "c5", "Di", "Lima", 10),
        ("o6", "12/25/2021", "c5", "Di", "Lima", 10),
        ("o7", None, "c6", "Em", "Lima", None),
        ("o8", "12/25/2021", None, None, "Lima", 5),
    ]
    return lines_frame(spark, [make_line(**dict(zip(columns, row))) for row in rows])


def test_ranking_by_name_merges_customers_with_same_name(lines):
    top_ranked = [("Ash", 300, 1), ("Bo", 300, 1), ("Cy", 20, 3), ("Di", 20, 3)]
    assert as_multiset(customers.rank_customers(lines, *NAME_KEYS)) == as_multiset(
        [*top_ranked, (None, 5, 5), ("Em", None, 6)]
    )
    assert as_multiset(customers.get_top_ranked_customers(lines, 3)) == as_multiset(
        top_ranked
    )


def test_ranking_after_join_double_counts_customer_with_two_cities(lines):
    ranking = collect_rows(customers.rank_customers_after_join(lines))
    assert ranking[:3] == [("Ash", 500, 1), ("Bo", 300, 2), ("Ash", 50, 3)]
    assert [rank for _, _, rank in ranking[3:]] == [4, 4, 6]


def test_average_is_computed_over_customer_totals_not_lines(lines):
    above_average_df = customers.get_above_average_customers(lines, *ID_AND_NAME_KEYS)
    assert as_multiset(above_average_df) == as_multiset(
        [("c1", "Ash", 250), ("c2", "Bo", 300)]
    )


def test_top_lines_keeps_ties_and_skips_null_ids_and_amounts(lines):
    ids = sorted(row.customer_id for row in customers.top_lines(lines).collect())
    assert ids == ["c1", "c1", "c2", "c3", "c4", "c5", "c5"]


def test_order_count_filter_counts_distinct_orders(lines):
    names = {
        row.customer_name for row in customers.filter_by_order_count(lines, 1).collect()
    }
    assert names == {"Bo", "Cy", "Di", "Em", None}


def test_bottom_k_sorts_null_sales_first(lines):
    names = [
        row.customer_name
        for row in sales.get_bottom_k_by_sales(lines, "customer_name", 5).collect()
    ]
    assert names == ["Em", None, "Cy", "Di", "Ash"]


def test_spend_tiers_split_until_only_max_total_remains(lines):
    tiers = dict(
        customers.assign_spend_tiers(lines).select("customer_id", "tier").collect()
    )
    assert tiers == {"c1": 1, "c2": 2, "c3": 0, "c4": 0, "c5": 0}


def test_monthly_revenue_parses_dates_unless_positional_is_set(lines):
    expected_parsed = [
        (None, None),
        ("2021-03", 250),
        ("2021-11", 300),
        ("2021-12", 95),
    ]
    assert collect_rows(trends.monthly_revenue(lines)) == expected_parsed
    expected_positional = [
        (None, None),
        ("021-11", 300),
        ("2021-03", 200),
        ("2021-12", 95),
        ("21-3/", 50),
    ]
    assert (
        collect_rows(trends.monthly_revenue(lines, positional=True))
        == expected_positional
    )


def test_monthly_revenue_accepts_date_and_double_columns(spark):
    rows = [(date(2021, 3, 7), 1.5), (date(2021, 3, 8), float("nan"))]
    typed_df = make_frame(spark, rows, "order_date date, sales double")
    assert collect_rows(trends.monthly_revenue(typed_df)) == [("2021-03", 1.5)]
