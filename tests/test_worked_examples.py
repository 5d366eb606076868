"""Tests that compare query output with hand-computed results on small synthetic datasets."""

from datetime import date, datetime

import pytest

from tallyhouse.plans.catalog import named_queries
from tests import samples
from tests.compare import as_multiset, collect_rows
from tests.samples import (
    SALES_HEADER,
    make_delete,
    make_line,
    make_listing,
    sales_record,
    make_upsert,
)


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query_name, **tables):
        return named_queries()[query_name](
            spark, samples.write_dataset(tmp_path, **tables)
        )

    return run_query


def make_lines(columns, *rows):
    return [make_line(**dict(zip(columns.split(), row))) for row in rows]


def test_customer_cohorts(answer):
    rows = make_lines(
        "customer_id order_date sales",
        ("a", "12/31/2021", 10),
        ("a", "2/1/2022", 5),
        ("a", "2/1/2022", 5),
        ("b", "12/01/2021", 1),
        ("b", "11/31/2021", 99),
        ("A", "1/9/2022", None),
        (None, "1/9/2022", 99),
    )
    assert as_multiset(answer("customer_cohorts", lines=rows)) == as_multiset(
        [("2021-12", 0, 2, 2, 11), ("2021-12", 2, 1, 2, 10), ("2022-01", 0, 1, 1, None)]
    )


def test_monthly_trend_by_category(answer):
    rows = make_lines(
        "category order_date sales",
        ("x", "12/5/2021", 10),
        ("x", "1/5/2022", 4),
        ("x", "12/5/2022", 25),
        (None, "6/5/2022", None),
        ("y", "pending", 1),
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(answer("monthly_trend_by_category", lines=rows))
    }
    assert len(actual) == 2 * 13
    assert actual["x", "2021-12"] == (10, None, None, 10)
    assert actual["x", "2022-01"] == (4, -6, None, 4)
    assert actual["x", "2022-02"] == (0, -4, None, 4)
    assert actual["x", "2022-12"] == (25, 25, 15, 29)
    assert actual[None, "2022-12"] == (0, 0, 0, 0)


def test_revenue_restatement(answer):
    rows = make_lines("line_id sales", (1, 10), (1, 10), (2, 7), (3, 1))
    changes = [
        make_upsert(1, 1, sales=99),
        *[make_upsert(2, 1, sales=12, order_date="4/1/2021")] * 2,
        make_delete(3, 2),
        make_upsert(4, 9, sales=None, order_date=None),
    ]
    assert as_multiset(
        answer("revenue_restatement", lines=rows, corrections=changes)
    ) == as_multiset([("2021-03", 28, 1, -27), ("2021-04", 0, 12, 12), (None, 0, 0, 0)])


def test_region_category_cube(answer):
    rows = make_lines(
        "region category order_id customer_id sales",
        ("W", "x", "o1", "c1", 10),
        ("W", None, "o1", None, 30),
        (None, "x", "o2", "c1", None),
    )
    assert as_multiset(answer("region_category_cube", lines=rows)) == as_multiset(
        [
            ("both", "W", "x", 10, 1, 1, 0.25),
            ("both", "W", None, 30, 1, 0, 0.75),
            ("both", None, "x", None, 1, 1, None),
            ("region", "W", None, 40, 1, 1, 1.0),
            ("region", None, None, None, 1, 1, None),
            ("category", None, "x", 10, 2, 1, 0.25),
            ("category", None, None, 30, 1, 0, 0.75),
            ("all", None, None, 40, 2, 1, 1.0),
        ]
    )


def test_shipping_delay_by_mode(answer):
    ship_dates = [
        "3/7/2021",
        "3/8/2021",
        "3/8/2021",
        "3/9/2021",
        "3/16/2021",
        "3/6/2021",
        "soon",
    ]
    rows = [
        *(make_line(ship_date=day) for day in ship_dates),
        make_line(ship_mode=None, order_date=None),
    ]
    assert as_multiset(answer("shipping_delay_by_mode", lines=rows)) == as_multiset(
        [("Ground", 6, 1, 1, 3.0, 1.5, 9), (None, 1, 1, 0, None, None, None)]
    )


def test_dimension_key_conflicts(answer):
    rows = [make_line(), make_line(), make_line(city=None)]
    rows.append(make_line(city="rome", segment="Firm", order_date="3/7/2021"))
    rows += [make_line(product_id=None, product_name=name) for name in "ab"]
    assert as_multiset(answer("dimension_key_conflicts", lines=rows)) == as_multiset(
        [
            ("customers", "c1", "city", 3, 3),
            ("customers", "c1", "segment", 2, 3),
            ("orders", "o1", "order_date", 2, 2),
        ]
    )


def test_join_fanout_audit(answer):
    rows = make_lines(
        "customer_id city sales",
        *[("a", "Rome", 10)] * 2,
        ("a", None, 1),
        *((key, city, None) for key in ("b", None) for city in ("Rome", "Oslo")),
        ("c", "Rome", 5),
    )
    assert as_multiset(answer("join_fanout_audit", lines=rows)) == as_multiset(
        [("a", 2, 3, 6, 21, 42), ("b", 2, 2, 4, None, None)]
    )


def test_customer_scorecard(answer):
    rows = make_lines(
        "customer_name order_id sales",
        ("Ann", "o1", 10),
        ("Ann", "o2", 5),
        *((name, "o3", 10) for name in (None, "Bo", "Cy", "Di", "al")),
        ("Eve", "o4", 5),
        ("Zed", None, None),
    )
    assert as_multiset(answer("customer_scorecard_job", lines=rows)) == as_multiset(
        [
            ("Ann", 15, 2, 10, False, True, True, False),
            (None, 10, 1, 10, True, False, True, True),
            ("Bo", 10, 1, 10, True, False, True, True),
            ("Cy", 10, 1, 10, True, False, True, True),
            ("Di", 10, 1, 10, True, False, True, False),
            ("al", 10, 1, 10, True, False, False, False),
            ("Eve", 5, 1, 5, True, False, False, True),
            ("Zed", None, 0, None, False, False, False, True),
        ]
    )


def test_category_stats(answer):
    rows = make_lines(
        "category sales quantity",
        *[("x", 10, 1)] * 2,
        ("x", -5, None),
        ("x", None, 7),
        ("X", None, None),
        (None, 3, -2),
    )
    assert as_multiset(answer("category_stats", lines=rows)) == as_multiset(
        [("x", 5.0, 9), ("X", None, None), (None, 3.0, -2)]
    )


def test_category_price_summary(answer):
    prices = [("a", "1000"), ("a", "₹1,000"), (None, "3000"), ("b", "ask"), ("b", "$5")]
    rows = [
        make_listing(category=category, final_price=price) for category, price in prices
    ]
    rows.append(make_listing(category="c", final_price=None))
    assert as_multiset(answer("category_price_summary", listings=rows)) == as_multiset(
        [
            ("a", 2, 2, 1, 4000.0, 2000.0, 3000.0),
            ("b", 1, 0, 0, None, None, None),
            ("c", 1, 0, 0, None, None, None),
        ]
    )


def test_price_parse_failures(answer):
    prices = [(1, "inf"), (1, "inf"), (2, "inf"), (None, "")]
    prices += [(3, None), (3, '"₹1,299" '), (3, "1e3")]
    rows = [
        make_listing(product_id=product_id, final_price=price)
        for product_id, price in prices
    ]
    assert as_multiset(answer("price_parse_failures", listings=rows)) == as_multiset(
        [("inf", 3, 2), ("", 1, 0)]
    )


def test_late_arriving_lines_split_and_merge_customer_versions(answer):
    early = datetime(2021, 4, 1)
    late = datetime(2024, 7, 1)
    rows = make_lines(
        "customer_id order_date city sales loaded_at",
        ("a", "3/1/2021", "Rome", 1, early),
        ("a", "3/3/2021", "Rome", None, early),
        ("a", "3/2/2021", None, 4, late),
        ("b", "3/1/2021", "Rome", 1, early),
        ("b", "3/2/2021", "Oslo", 2, early),
        *[("b", "03/02/2021", "Rome", 4, late)] * 2,
    )
    history_df = answer("customer_history_job", lines=rows)
    days = [date(2021, 3, day) for day in (1, 2, 3)]
    assert as_multiset(
        history_df.drop("customer_name", "segment", "country", "state", "region")
    ) == as_multiset(
        [
            ("a", "Rome", days[0], days[1], 1, 1),
            ("a", None, days[1], days[2], 1, 4),
            ("a", "Rome", days[2], None, 1, None),
            ("b", "Rome", days[0], None, 4, 11),
        ]
    )


def test_delivery_drift(answer):
    baseline_rows = [
        make_line(city=city, sales=n, state=None)
        for city, n in zip("aabc", (1, 2, 3, 10))
    ]
    records = [
        sales_record(city=city, sales=sales)
        for city, sales in [("A", "2.0"), ("NA", "9")]
    ]
    drift_df = answer(
        "delivery_drift_job",
        lines=baseline_rows,
        sales_files={"f": [SALES_HEADER, *records]},
    )
    actual = {row[0]: row[1:] for row in collect_rows(drift_df)}
    assert actual["city"] == (0, 0.5, 1, 1)
    assert actual["sales"] == (0, 0, 1, 0.25)
    assert actual["state"] == (1, 0, 2, None)
    assert actual["region"] == (0, 0, 0, 0) and len(actual) == 17


def test_column_dependencies(answer):
    rows = make_lines(
        "city state", ("a", "x"), ("a", "x"), ("a", None), ("b", "x"), (None, "y")
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(answer("column_dependencies", lines=rows))
    }
    assert actual["city", "state"] == (4, 2, 1, 1, 0.75)
    assert actual["state", "city"] == (4, 2, 1, 1, 0.75)
    assert actual["region", "city"] == (5, 1, 1, 2, 0.6) and len(actual) == 210
