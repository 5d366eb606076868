"""Queries backed by machine learning models.

The reference SQL covers only the observed columns. Tests evaluate predictions on held-out data.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import categories, forecast, prices, repeat_purchase, segments
from tallyhouse.plans import sql_parts as sql
from tallyhouse.sources.dataset import listings, order_lines

# Holdout year: predicted from earlier years, then compared with the actuals.
TARGET_YEAR = 2024

_DATED_LINES = (
    f"(SELECT *, {sql.ORDERED_ON} AS day FROM order_lines WHERE day IS NOT NULL)"
)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(order_lines(spark, data_dir), k=5)


CUSTOMER_PROFILES_SQL = f"""
SELECT customer_id, max(max(day)) OVER () - max(day) AS recency_days,
    count(DISTINCT order_id) AS n_orders, coalesce(sum(sales), 0) AS total_sales
FROM {_DATED_LINES} WHERE customer_id IS NOT NULL GROUP BY 1"""


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's monthly revenue in the target year, as forecast and as it turned out."""
    return forecast.forecast_revenue(order_lines(spark, data_dir), TARGET_YEAR)


ACTUAL_REVENUE_SQL = f"""
SELECT category, printf('{TARGET_YEAR}-%02d', m) AS month,
    coalesce(sum(sales) FILTER (year(day) = {TARGET_YEAR} AND month(day) = m), 0) AS actual_revenue
FROM {_DATED_LINES}, generate_series(1, 12) AS months(m)
WHERE category IS NOT NULL GROUP BY 1, m HAVING year(min(day)) < {TARGET_YEAR}"""


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each existing customer's target-year purchase probability and actual outcome."""
    return repeat_purchase.predict_repeat_purchase(
        order_lines(spark, data_dir), TARGET_YEAR
    )


PURCHASE_OUTCOMES_SQL = f"""
SELECT customer_id, count(DISTINCT order_id) FILTER (year(day) < {TARGET_YEAR}) AS n_orders,
    bool_or(year(day) = {TARGET_YEAR}) AS bought_again
FROM {_DATED_LINES} WHERE customer_id IS NOT NULL
GROUP BY 1 HAVING year(min(day)) < {TARGET_YEAR}"""


def impute_category_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's category from its title to impute missing categories."""
    return categories.predict_categories(listings(spark, data_dir))


def impute_price_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's price from its other columns to impute missing or invalid prices."""
    return prices.predict_prices(listings(spark, data_dir))
