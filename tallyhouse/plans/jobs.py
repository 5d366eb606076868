"""End-to-end jobs that run on archived deliveries restored to CSV files."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.jobs import full_run, listings, sales
from tallyhouse.plans import sql_parts as sql
from tallyhouse.sources import archive
from tallyhouse.sources.warehouse import Warehouse

_SALES_TABLES = f"""
raw_lines AS MATERIALIZED {sql.LOADED_LINES},
dim_customers AS (SELECT DISTINCT {sql.CUSTOMER_COLUMNS} FROM raw_lines),
dim_orders AS (SELECT DISTINCT {sql.ORDER_COLUMNS} FROM raw_lines),
dim_products AS (SELECT DISTINCT {sql.PRODUCT_COLUMNS} FROM raw_lines)"""


def explore_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the listing files: type, missing count and summary statistics per column."""
    warehouse = Warehouse.in_scratch(spark, "explore")
    return listings.explore(
        warehouse, archive.restore(spark, data_dir, archive.LISTINGS)
    )


EXPLORE_LISTINGS_JOB_SQL = f"""
WITH raw AS MATERIALIZED {sql.LOADED_LISTINGS}
SELECT column_name, list_position({schemas.LISTING.names}, column_name)::BIGINT AS position, kind,
    (SELECT count(*) FROM raw) AS n_rows, (SELECT count(*) FROM raw) - count AS n_missing,
    mean, std, min, p25, p50, p75, max, n_unique, top, freq
FROM (SELECT 'numeric' AS kind, * FROM {sql.numeric_summary_sql("raw")}
    UNION ALL BY NAME SELECT 'text' AS kind, * FROM {sql.text_summary_sql("raw", schemas.LISTING)})"""


def clean_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the listing files, export the result as CSV and read it back."""
    warehouse = Warehouse.in_scratch(spark, "clean")
    return listings.clean(warehouse, archive.restore(spark, data_dir, archive.LISTINGS))


CLEAN_LISTINGS_JOB_SQL = f"FROM {sql.clean_listings_sql(sql.LOADED_LISTINGS)}"


def load_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales files into a typed warehouse table."""
    warehouse = Warehouse.in_scratch(spark, "load")
    return sales.load(warehouse, archive.restore(spark, data_dir, archive.SALES))


LOAD_ORDER_LINES_JOB_SQL = f"FROM {sql.LOADED_LINES}"


def rebuild_dimensions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three dimensions; return row and ID counts for them and the raw order lines."""
    warehouse = Warehouse.in_scratch(spark, "dimensions")
    return sales.rebuild_dimensions(
        warehouse, archive.restore(spark, data_dir, archive.SALES)
    )


REBUILD_DIMENSIONS_JOB_SQL = f"WITH {_SALES_TABLES}" + " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
    count(DISTINCT id) FILTER (n > 1) AS n_repeated_ids
FROM (SELECT #1 AS id, count(*) OVER (PARTITION BY #1) AS n FROM {table})"""
    for table in ("raw_lines", "dim_customers", "dim_orders", "dim_products")
)


def sales_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales report: counts, quality checks, totals, monthly trend and top sellers."""
    warehouse = Warehouse.in_scratch(spark, "report")
    return sales.sales_report(
        warehouse, archive.restore(spark, data_dir, archive.SALES)
    )


SALES_REPORT_JOB_SQL = f"""
WITH {_SALES_TABLES}
SELECT section, NULL::VARCHAR AS label, value::DOUBLE AS value
FROM (
    UNPIVOT (
        SELECT count(*) AS total_rows, count(*) FILTER (region = 'West') AS west,
            count(*) FILTER (category = 'Technology') AS technology,
            count(*) FILTER (sales > 1000) AS large,
            (SELECT count(*) FROM (SELECT 1 FROM raw_lines GROUP BY order_id HAVING count(*) > 1))
                AS repeated_orders,
            count(*) - count(customer_name) AS missing_customer_name,
            count(*) - count(product_name) AS missing_product_name,
            count(*) - count(sales) AS missing_sales
        FROM raw_lines)
    ON COLUMNS(*) INTO NAME section VALUE value)
UNION ALL SELECT 'category_mean', category, avg(sales) FROM raw_lines GROUP BY 2
UNION ALL SELECT 'category_quantity', category, sum(quantity) FROM raw_lines GROUP BY 2
UNION ALL SELECT 'region', region, sum(sales) FROM raw_lines GROUP BY 2
UNION ALL SELECT 'category', category, sum(sales) FROM raw_lines GROUP BY 2
UNION ALL SELECT 'month', {sql.ORDER_MONTH}, sum(sales) FROM raw_lines GROUP BY 2
UNION ALL (SELECT 'top_products', product_name, sum(sales) FROM raw_lines
    GROUP BY 2 ORDER BY 3 DESC NULLS LAST, 2 NULLS FIRST LIMIT 10)
UNION ALL (SELECT 'top_customers', customer_name, sum(sales) FROM raw_lines
    GROUP BY 2 ORDER BY 3 DESC NULLS LAST, 2 NULLS FIRST LIMIT 10)"""


def customer_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by actual sales and by sales after joining the customer dimension."""
    warehouse = Warehouse.in_scratch(spark, "customers")
    return sales.customer_analysis(
        warehouse, archive.restore(spark, data_dir, archive.SALES)
    )


CUSTOMER_ANALYSIS_JOB_SQL = f"""
WITH {_SALES_TABLES},
totals AS (SELECT customer_id, customer_name, sum(sales) AS total_sales FROM raw_lines GROUP BY ALL)
SELECT totals.*,
    coalesce(total_sales * count(total_sales) OVER () > sum(total_sales) OVER (), false)
        AS above_average,
    rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS sales_rank, joined_total, joined_rank
FROM totals LEFT JOIN (
    SELECT *, rank() OVER (ORDER BY joined_total DESC NULLS LAST) AS joined_rank
    FROM {sql.joined_totals_sql("raw_lines")}) AS joined
ON joined.customer_id = totals.customer_id
    AND joined.customer_name IS NOT DISTINCT FROM totals.customer_name"""


def all_jobs_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a full run partway, resume it and return the row count of each main output."""
    warehouse = Warehouse.in_scratch(spark, "full_run")
    input_dirs = [
        archive.restore(spark, data_dir, name)
        for name in (archive.LISTINGS, archive.SALES)
    ]
    full_run.run_all(warehouse, *input_dirs, stop_after="dim_customers")
    full_run.run_all(warehouse, *input_dirs)
    return full_run.count_output_rows(warehouse)


ALL_JOBS_RESTART_SQL = f"""
WITH {_SALES_TABLES}
SELECT 'cleaned_listings' AS output_name, count(*) AS n_rows FROM ({CLEAN_LISTINGS_JOB_SQL})
UNION ALL SELECT 'raw_lines', count(*) FROM raw_lines
UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'dim_orders', count(*) FROM dim_orders
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'sales_report', count(*) FROM ({SALES_REPORT_JOB_SQL})
UNION ALL SELECT 'customer_analysis', count(*) FROM ({CUSTOMER_ANALYSIS_JOB_SQL})"""
