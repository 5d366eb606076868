"""Queries for the individual listing cleaning steps and the full cleaning pipeline."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analysis import listings as analysis
from tallyhouse.analysis.listings import HIGH_PRICE_THRESHOLD, ID_COLUMNS, PRICE_COLUMN
from tallyhouse.operators import cleaning, filters
from tallyhouse.plans import sql_parts as sql
from tallyhouse.sources.dataset import listings


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ID, title, category and raw price string of each listing."""
    return listings(spark, data_dir).select(
        "product_id", "title", "category", PRICE_COLUMN
    )


SELECT_COLUMNS_SQL = "SELECT product_id, title, category, final_price FROM listings"


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the listing columns that have a numeric data type."""
    return cleaning.select_by_type(listings(spark, data_dir), "numeric")


SELECT_BY_TYPE_SQL = "SELECT product_id, list_price, rating, stock FROM listings"


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in the listings with the column mean."""
    return cleaning.impute_mean(listings(spark, data_dir), exclude=ID_COLUMNS)


IMPUTE_MEAN_SQL = f"FROM {sql.impute_mean_sql('listings')}"


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing string values in the listings with the column mode."""
    return cleaning.impute_mode(listings(spark, data_dir), exclude=ID_COLUMNS)


IMPUTE_MODE_SQL = f"FROM {sql.impute_mode_sql('listings')}"


def impute_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in the listings with the category mean."""
    return cleaning.impute_group_mean(
        listings(spark, data_dir), ["category"], exclude=ID_COLUMNS
    )


IMPUTE_BY_CATEGORY_SQL = f"""
SELECT * REPLACE (
    coalesce(list_price, avg(list_price) OVER own, avg(list_price) OVER ()) AS list_price,
    coalesce(rating, avg(rating) OVER own, avg(rating) OVER ()) AS rating,
    coalesce(stock, avg(stock) OVER own, avg(stock) OVER ()) AS stock)
FROM {sql.nan_to_null_sql("listings")} WINDOW own AS (PARTITION BY category)"""


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the listings' price strings into numbers."""
    return cleaning.parse_prices(listings(spark, data_dir), PRICE_COLUMN)


PARSE_PRICE_SQL = f"SELECT * REPLACE ({sql.PARSED_PRICE} AS final_price) FROM listings"


def price_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unparseable price string with counts of the affected listings and products."""
    return analysis.price_parse_failures(listings(spark, data_dir))


PRICE_PARSE_FAILURES_SQL = f"""
SELECT final_price, count(*) AS n_rows, count(DISTINCT product_id) AS n_products
FROM listings WHERE final_price IS NOT NULL AND {sql.PARSED_PRICE} IS NULL GROUP BY 1"""


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the listings without imputing values or parsing prices."""
    return cleaning.drop_duplicates(listings(spark, data_dir))


DROP_DUPLICATES_SQL = f"SELECT DISTINCT * FROM {sql.nan_to_null_sql('listings')}"


def derive_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse listing prices, then add a quantity of 1 and the resulting total amount."""
    return cleaning.derive_amount(parse_price(spark, data_dir), PRICE_COLUMN)


DERIVE_AMOUNT_SQL = f"""
SELECT *, 1::BIGINT AS quantity, final_price * quantity AS total_amount FROM ({PARSE_PRICE_SQL})"""


def filter_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings priced above 1000 after imputation and parsing, including duplicates."""
    return filters.filter_above(
        analysis.fill_and_parse(listings(spark, data_dir)),
        PRICE_COLUMN,
        HIGH_PRICE_THRESHOLD,
    )


FILTER_PRICE_SQL = (
    f"FROM {sql.impute_and_parse_sql('listings')} WHERE final_price > 1000"
)


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the listings: impute missing values, parse prices, deduplicate and derive amounts."""
    return analysis.clean(listings(spark, data_dir))


CLEAN_LISTINGS_SQL = f"FROM {sql.clean_listings_sql('listings')}"


def category_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing counts and price statistics per category after cleaning."""
    return analysis.category_price_summary(clean_listings(spark, data_dir))


CATEGORY_PRICE_SUMMARY_SQL = f"""
SELECT category, count(*) AS n_listings, count(final_price) AS n_priced,
    count(*) FILTER (final_price > 1000) AS n_above_1000, sum(final_price) AS total_amount,
    avg(final_price) AS mean_price, max(final_price) AS max_price
FROM {sql.clean_listings_sql("listings")} GROUP BY 1"""
