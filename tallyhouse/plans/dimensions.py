"""Customer, order and product dimension tables, and audits of their keys."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analysis import dimensions
from tallyhouse.plans import sql_parts as sql
from tallyhouse.sources.dataset import order_lines
from tallyhouse.sources.warehouse import Warehouse


def _rebuild_dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    dim_df = dimensions.dimension(order_lines(spark, data_dir), name)
    return Warehouse.in_scratch(spark, "dimensions").replace(f"dim_{name}", dim_df)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the customer dimension, with one row per ID, name, segment and location."""
    return _rebuild_dimension(spark, data_dir, "customers")


DIM_CUSTOMERS_SQL = f"SELECT DISTINCT {sql.CUSTOMER_COLUMNS} FROM order_lines"


def dim_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the order dimension, with one row per order shipment."""
    return _rebuild_dimension(spark, data_dir, "orders")


DIM_ORDERS_SQL = f"SELECT DISTINCT {sql.ORDER_COLUMNS} FROM order_lines"


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the product dimension, with one row per ID, category and name."""
    return _rebuild_dimension(spark, data_dir, "products")


DIM_PRODUCTS_SQL = f"SELECT DISTINCT {sql.PRODUCT_COLUMNS} FROM order_lines"


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs that are not unique in their dimension, with the conflicting attributes."""
    return dimensions.find_key_conflicts(order_lines(spark, data_dir))


DIMENSION_KEY_CONFLICTS_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS dimension, {key} AS id_value, '{attribute}' AS attribute,
    count(DISTINCT [{attribute}]) AS n_values,
    count(DISTINCT [{", ".join(attributes)}]) AS n_dimension_rows
FROM order_lines WHERE {key} IS NOT NULL GROUP BY {key} HAVING n_values > 1"""
    for name, (key, *attributes) in dimensions.DIMENSIONS.items()
    for attribute in attributes
)


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and sales inflated by join fan-out on the customer dimension, per ID."""
    return dimensions.compute_join_fanout(order_lines(spark, data_dir))


JOIN_FANOUT_AUDIT_SQL = f"""
WITH dim AS ({DIM_CUSTOMERS_SQL})
SELECT customer_id, n_dimension_rows, n_lines, n_joined_rows, true_total, joined_total
FROM (SELECT customer_id, count(*) AS n_dimension_rows FROM dim GROUP BY 1 HAVING count(*) > 1)
JOIN (SELECT customer_id, count(*) AS n_lines, sum(sales) AS true_total FROM order_lines GROUP BY 1)
USING (customer_id)
JOIN (
    SELECT customer_id, count(*) AS n_joined_rows, sum(sales) AS joined_total
    FROM dim JOIN order_lines USING (customer_id) GROUP BY 1) USING (customer_id)"""


def shipping_delay_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median and maximum days from order to shipment per ship mode."""
    orders = dimensions.dimension(order_lines(spark, data_dir), "orders")
    return dimensions.shipping_delay_by_mode(orders)


SHIPPING_DELAY_BY_MODE_SQL = f"""
SELECT ship_mode, count(*) AS n_shipments, count(*) - count(days) AS n_undated,
    count(*) FILTER (days < 0) AS n_early, avg(days) FILTER (days >= 0) AS mean_days,
    median(days) FILTER (days >= 0) AS median_days, max(days) FILTER (days >= 0) AS max_days
FROM (
    SELECT ship_mode, {sql.parse_date_sql("ship_date")} - {sql.ORDERED_ON} AS days
    FROM ({DIM_ORDERS_SQL}))
GROUP BY 1"""
