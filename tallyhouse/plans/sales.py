"""Order line filters and sales aggregations by region and category."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analysis import sales
from tallyhouse.operators import filters, sketches
from tallyhouse.operators.profiling import QUARTILES
from tallyhouse.sources.dataset import order_lines


def filter_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines in the West region."""
    return sales.in_region(order_lines(spark, data_dir))


FILTER_REGION_SQL = "FROM order_lines WHERE region = 'West'"


def filter_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines in the Technology category."""
    return sales.in_category(order_lines(spark, data_dir))


FILTER_CATEGORY_SQL = "FROM order_lines WHERE category = 'Technology'"


def filter_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with sales above 1000."""
    return sales.large_lines(order_lines(spark, data_dir))


FILTER_SALES_SQL = "FROM order_lines WHERE sales > 1000"


def lines_above_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with above-average sales."""
    return filters.above_average(order_lines(spark, data_dir), "sales")


LINES_ABOVE_AVG_SQL = """
FROM order_lines QUALIFY sales::DECIMAL(38, 4) * count(sales) OVER () > sum(sales) OVER ()"""


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per region in descending order."""
    return sales.get_sorted_sales_totals(order_lines(spark, data_dir), "region")


SALES_BY_REGION_SQL = """
SELECT region, sum(sales) AS total_sales FROM order_lines
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST"""


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per category in descending order."""
    return sales.get_sorted_sales_totals(order_lines(spark, data_dir), "category")


SALES_BY_CATEGORY_SQL = """
SELECT category, sum(sales) AS total_sales FROM order_lines
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST"""


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average order line sales and total quantity per category."""
    return sales.category_stats(order_lines(spark, data_dir))


CATEGORY_STATS_SQL = """
SELECT category, sum(sales)::DOUBLE / count(sales) AS average_sales,
    try_cast(sum(quantity) AS BIGINT) AS total_quantity
FROM order_lines GROUP BY 1"""


def region_category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, orders and customers by region and category, with subtotals and shares."""
    return sales.region_category_cube(order_lines(spark, data_dir))


REGION_CATEGORY_CUBE_SQL = """
SELECT ['both', 'region', 'category', 'all'][grouping(region, category) + 1] AS level,
    region, category, sum(sales) AS total_sales, count(DISTINCT order_id) AS n_orders,
    count(DISTINCT customer_id) AS n_customers,
    sum(sales)::DOUBLE / (SELECT nullif(sum(sales), 0) FROM order_lines) AS share
FROM order_lines GROUP BY CUBE (region, category)"""


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate sales quartiles per category, with a rank error of at most 0.1%."""
    return sketches.approx_quantiles(
        order_lines(spark, data_dir), ["category"], "sales", QUARTILES
    )
