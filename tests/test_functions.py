"""Tests for the column expressions that parse prices, numbers and dates and normalize names."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from tallyhouse.functions import dates, numbers, text
from tallyhouse.functions.columns import snake_case
from tests.samples import make_frame


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column expression on strings, with results keyed by input."""

    def run(column_fn, inputs):
        df = make_frame(spark, [(value,) for value in inputs], "text string")
        return dict(df.select("text", column_fn(F.col("text"))).collect())

    return run


def test_parse_price_strips_only_quotes_rupee_signs_and_commas(evaluate):
    prices = {
        '"₹1,299.00"': 1299.0,
        "₹1,00,000": 100000.0,
        "-₹5": -5.0,
        "1e3": 1000.0,
        ".5": 0.5,
        "1.234,50": 1.2345,
        " 7\t": 7.0,
    }
    assert evaluate(numbers.parse_price, prices) == prices


def test_parse_price_returns_null_for_invalid_input(evaluate):
    inputs = [
        "$5",
        "Rs. 499",
        "12d",
        "45f",
        "0x1p3",
        "nan",
        "inf",
        "",
        "1 000",
        "₹४९९",
        None,
    ]
    assert evaluate(numbers.parse_price, inputs) == dict.fromkeys(inputs)


def test_parse_as_long_returns_null_for_overflow_or_non_integer(evaluate):
    expected = {
        "+7": 7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "3.0": None,
        "3 pcs": None,
    }
    assert evaluate(lambda col: numbers.parse_as(col, LongType()), expected) == expected


def test_parse_as_decimal_returns_null_for_out_of_range_or_invalid_input(evaluate):
    max_value = "99999999999999.9999"
    expected = {
        max_value: Decimal(max_value),
        "1" * 15: None,
        "12,50": None,
        "1e-999999999": None,
    }
    assert (
        evaluate(lambda col: numbers.parse_as(col, DecimalType(18, 4)), expected)
        == expected
    )


def test_parse_date_accepts_optional_zero_padding(evaluate):
    expected = {
        "03/07/2021": date(2021, 3, 7),
        "3/7/2021": date(2021, 3, 7),
        "2/29/2024": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
    }
    assert evaluate(dates.parse_date, expected) == expected


def test_parse_date_returns_null_for_invalid_input(evaluate):
    inputs = [
        "02/30/2022",
        "2/29/2023",
        "2022-03-07",
        "3/7/22",
        "3/7/2021 ",
        "3/7/2021\n",
        "",
        None,
    ]
    assert evaluate(dates.parse_date, inputs) == dict.fromkeys(inputs)


def test_month_index_round_trips_to_year_month(evaluate):
    def to_year_month(col):
        return dates.format_month_index(dates.to_month_index(dates.parse_date(col)))

    expected = {"1/31/2021": "2021-01", "12/1/2021": "2021-12", "5/5/0021": "0021-05"}
    assert evaluate(to_year_month, expected) == expected


def test_positional_month_is_correct_only_for_zero_padded_dates(evaluate):
    expected = {
        "03/07/2021": "2021-03",
        "11/8/2021": "021-11",
        "3/7/2021": "21-3/",
        None: None,
    }
    assert evaluate(dates.positional_month, expected) == expected


def test_name_key_normalizes_case_and_spaces_but_keeps_accents(evaluate):
    expected = {"  BO   LÉ ": "bo lé", "Bo\tLe": "bo\tle", " ": ""}
    assert evaluate(text.name_key, expected) == expected


def test_spelling_key_also_normalizes_accents_and_punctuation(evaluate):
    spellings = ["René d'Or", " RENE  D OR.", "Rene\N{COMBINING ACUTE ACCENT} d-Or"]
    assert set(evaluate(text.spelling_key, spellings).values()) == {"rene d or"}


def test_converts_headers_to_snake_case():
    assert list(map(snake_case, ["Sub-Category", "Order ID", " a.b "])) == [
        "sub_category",
        "order_id",
        "a_b",
    ]
