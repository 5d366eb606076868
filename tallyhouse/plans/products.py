"""Product queries: best sellers, co-purchases and entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analysis import products, sales
from tallyhouse.sources.dataset import order_lines


def top_ten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product names by total sales."""
    return sales.get_top_k_by_sales(order_lines(spark, data_dir), "product_name", 10)


TOP_TEN_PRODUCTS_SQL = """
SELECT product_name, sum(sales) AS total_sales FROM order_lines
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST LIMIT 10"""


def top_products_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products per region and category, with their share of group sales."""
    return sales.top_products_per_group(order_lines(spark, data_dir), 3)


TOP_PRODUCTS_PER_GROUP_SQL = """
SELECT *, rank() OVER (PARTITION BY region, category ORDER BY total_sales DESC) AS sales_rank,
    total_sales::DOUBLE / nullif(sum(total_sales) OVER (PARTITION BY region, category), 0) AS share
FROM (
    SELECT region, category, product_id, sum(sales) AS total_sales
    FROM order_lines WHERE product_id IS NOT NULL AND sales IS NOT NULL GROUP BY ALL)
QUALIFY sales_rank <= 3"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    return products.find_copurchased_products(order_lines(spark, data_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH contents AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS n
    FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_together,
    a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM contents) / (a.n * b.n) AS lift
FROM contents AS a JOIN contents AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5 HAVING count(*) > 1"""


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product ID with the size and total sales of its identity group.

    Groups are the connected components of product IDs linked by shared names.
    """
    return products.resolve_product_identities(order_lines(spark, data_dir))


PRODUCT_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE
totals AS (
    SELECT product_id, sum(sales) AS sales FROM order_lines
    WHERE product_id IS NOT NULL GROUP BY 1),
named AS (SELECT DISTINCT product_id, product_name FROM order_lines WHERE product_name <> ''),
links AS (
    SELECT a.product_id AS here, b.product_id AS there
    FROM named AS a JOIN named AS b USING (product_name)),
reached AS (
    SELECT product_id, product_id AS here FROM totals
    UNION SELECT product_id, there FROM reached JOIN links USING (here))
SELECT product_id, group_id, count(*) OVER members AS group_size,
    sum(sales) OVER members AS group_sales
FROM totals JOIN (SELECT product_id, min(here) AS group_id FROM reached GROUP BY 1)
USING (product_id) WINDOW members AS (PARTITION BY group_id)"""
