"""Tests for the cleaning steps and their ordering, using hand-computed expected values."""

from decimal import Decimal

import pytest

from tallyhouse.analysis import listings
from tallyhouse.operators import cleaning, filters, quality
from tests.compare import as_multiset, collect_rows
from tests.samples import NAN, make_frame


@pytest.fixture
def offers(spark):
    rows = [
        (1, "lamp", "home", '"₹1,200.00"', 4),
        (1, "lamp", "home", '"₹1,200.00"', 4),
        (1, "lamp", None, "1200", 4),
        (2, "mug", "home", None, None),
        (3, None, "toys", "ask", 1),
        (4, "kite", "toys", "₹1,000", 5),
    ]
    schema = "product_id long, title string, category string, final_price string, rating long"
    return make_frame(spark, rows, schema)


def test_imputation_runs_before_price_parsing_and_deduplication(offers):
    assert as_multiset(listings.clean(offers)) == as_multiset(
        [
            (1, "lamp", "home", 1200.0, 4.0, 1, 1200.0),
            (2, "mug", "home", 1200.0, 3.6, 1, 1200.0),
            (3, "lamp", "toys", None, 1.0, 1, None),
            (4, "kite", "toys", 1000.0, 5.0, 1, 1000.0),
        ]
    )
    assert collect_rows(quality.dedup_report(offers)) == [(6, 5)]


def test_price_filter_excludes_threshold_and_keeps_duplicates(offers):
    filtered_df = filters.filter_above(
        listings.fill_and_parse(offers), "final_price", 1000
    )
    assert sorted(row.product_id for row in filtered_df.collect()) == [1, 1, 1, 2]


def test_selects_columns_by_type(offers):
    assert cleaning.select_by_type(offers, "numeric").columns == [
        "product_id",
        "rating",
    ]
    assert cleaning.select_by_type(offers, "text").columns == [
        "title",
        "category",
        "final_price",
    ]
    with pytest.raises(ValueError, match="numeric"):
        cleaning.select_by_type(offers, "dates")


def test_imputation_treats_nan_as_missing_and_leaves_all_null_columns_null(spark):
    rows = [(None, 1.0, NAN, None), (2, NAN, None, None), (3, 3.0, None, None)]
    df = make_frame(spark, rows, "id long, a double, b double, t string")
    imputed_df = cleaning.impute_mode(cleaning.impute_mean(df, exclude=["id"]))
    assert collect_rows(imputed_df) == [
        (None, 1.0, None, None),
        (2, 2.0, None, None),
        (3, 3.0, None, None),
    ]


def test_all_null_group_falls_back_to_global_mean(spark):
    rows = [("a", 1), ("a", 2), ("a", None), (None, 9), (None, None), ("b", None)]
    imputed_df = cleaning.impute_group_mean(
        make_frame(spark, rows, "g string, v long"), ["g"]
    )
    assert as_multiset(imputed_df) == as_multiset(
        [("a", 1), ("a", 2), ("a", 1.5), (None, 9), (None, 9), ("b", 4)]
    )


def test_deduplication_treats_nan_but_not_empty_string_as_null(spark):
    df = make_frame(
        spark, [(NAN, None), (None, None), (None, "")], "v double, t string"
    )
    assert as_multiset(cleaning.drop_duplicates(df)) == as_multiset(
        [(None, None), (None, "")]
    )


def test_above_average_filter_excludes_nan(spark):
    df = make_frame(spark, [(1.0,), (NAN,), (3.0,), (None,)], "v double")
    assert collect_rows(filters.above_average(df, "v")) == [(3.0,)]


@pytest.mark.parametrize("common", ["5", "-5", "99999999999999.9998"])
def test_decimal_mean_is_not_rounded(spark, common):
    """One outlier in 200,000 rows shifts the mean by far less than Spark's decimal avg resolves."""

    def count_above_mean(outlier):
        amount_expr = (
            f"CAST(IF(id = 0, '{outlier}', '{common}') AS DECIMAL(18, 4)) AS v"
        )
        return filters.above_average(
            spark.range(200_000).selectExpr(amount_expr), "v"
        ).count()

    assert count_above_mean(Decimal(common) - Decimal("0.0001")) == 199_999
    assert count_above_mean(Decimal(common) + Decimal("0.0001")) == 1
