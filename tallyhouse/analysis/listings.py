"""Product listing cleaning and its effect on prices.

Steps run in a fixed order: impute missing values, parse prices, deduplicate, derive amounts. As a
result, means and modes include duplicate rows, a missing price is imputed with the most frequent
price *string*, an unparseable price stays null, and rows made identical by cleaning are
deduplicated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if

from tallyhouse.functions.numbers import parse_price
from tallyhouse.operators import cleaning
from tallyhouse.operators.cleaning import FillValues

ID_COLUMNS = ("product_id",)
PRICE_COLUMN = "final_price"
HIGH_PRICE_THRESHOLD = 1000


def compute_fill_values(listings: DataFrame) -> FillValues:
    """Compute the mean of each numeric column and the mode of each string column, except ids."""
    return {
        **cleaning.column_means(listings, ID_COLUMNS),
        **cleaning.column_modes(listings, ID_COLUMNS),
    }


def fill_and_parse(
    listings: DataFrame, fill_values: FillValues | None = None
) -> DataFrame:
    """Impute missing values and parse prices. By default, fill values come from ``listings``."""
    filled = cleaning.fill_missing(
        listings, compute_fill_values(listings) if fill_values is None else fill_values
    )
    return cleaning.parse_prices(filled, PRICE_COLUMN)


def clean(
    listings: DataFrame,
    fill_values: FillValues | None = None,
    deduplicate: Callable[[DataFrame], DataFrame] = cleaning.drop_duplicates,
) -> DataFrame:
    """Run all four cleaning steps. Streaming callers supply ``fill_values`` and ``deduplicate``."""
    return cleaning.derive_amount(
        deduplicate(fill_and_parse(listings, fill_values)), PRICE_COLUMN
    )


def price_parse_failures(listings: DataFrame) -> DataFrame:
    """Return each unparseable price string with its count of affected rows and products."""
    raw_price = col(PRICE_COLUMN)
    return (
        listings.filter(raw_price.isNotNull() & parse_price(raw_price).isNull())
        .groupBy(PRICE_COLUMN)
        .agg(
            count("*").alias("n_rows"), count_distinct("product_id").alias("n_products")
        )
    )


def category_price_summary(
    cleaned: DataFrame, high_price: int = HIGH_PRICE_THRESHOLD
) -> DataFrame:
    """Compute listing counts and price statistics per category from cleaned listings."""
    return cleaned.groupBy("category").agg(
        count("*").alias("n_listings"),
        count(PRICE_COLUMN).alias("n_priced"),
        count_if(col(PRICE_COLUMN) > high_price).alias(f"n_above_{high_price}"),
        F.sum("total_amount").alias("total_amount"),
        avg(PRICE_COLUMN).alias("mean_price"),
        F.max(PRICE_COLUMN).alias("max_price"),
    )
