"""Table writes, SQL queries and incremental updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tallyhouse.functions.columns import total
from tallyhouse.jobs import (
    customer_history,
    customer_table,
    line_table,
    monthly_table,
    star_schema,
)
from tallyhouse.plans import sql_parts as sql
from tallyhouse.sources.dataset import line_corrections, order_lines
from tallyhouse.sources.mergeable import MergeableTable
from tallyhouse.sources.scratch import new_folder
from tallyhouse.sources.warehouse import Warehouse

CATEGORY_TOTALS = """
SELECT category, sum(CAST(sales AS DECIMAL(38, 4))) AS total_sales
FROM order_lines GROUP BY category ORDER BY total_sales DESC NULLS LAST"""

PLACES = "SELECT DISTINCT country, region, state, city FROM order_lines"

# Exclusive ``loaded_at`` cutoff for the initial load of an incremental table.
FIRST_LOAD_UNTIL = "2024-07-01 00:00:00"


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the ``order_lines`` table and read it back."""
    warehouse = Warehouse.in_scratch(spark, "tables")
    return warehouse.replace("order_lines", order_lines(spark, data_dir))


TABLE_REPLACE_SQL = "FROM order_lines"


def table_query(
    spark: SparkSession, data_dir: str, question: str = CATEGORY_TOTALS
) -> DataFrame:
    """Run a SQL query against the stored ``order_lines`` table."""
    warehouse = Warehouse.in_scratch(spark, "tables")
    warehouse.replace("order_lines", order_lines(spark, data_dir))
    return warehouse.sql(question)


TABLE_QUERY_SQL = CATEGORY_TOTALS


def table_rebuild(
    spark: SparkSession, data_dir: str, definition: str = PLACES
) -> DataFrame:
    """Rebuild a derived table from SQL over ``order_lines``; defaults to distinct locations."""
    warehouse = Warehouse.in_scratch(spark, "tables")
    warehouse.replace("order_lines", order_lines(spark, data_dir))
    return warehouse.replace("derived", warehouse.sql(definition))


TABLE_REBUILD_SQL = PLACES


def _deliveries(spark: SparkSession, data_dir: str) -> list[tuple[str, DataFrame]]:
    """Split the order lines into an initial load and an incremental batch delivered twice."""
    lines_df = order_lines(spark, data_dir)
    is_incremental = col("loaded_at") >= lit(FIRST_LOAD_UNTIL).cast("timestamp_ntz")
    return [
        ("first", lines_df.filter(~is_incremental)),
        *[("later", lines_df.filter(is_incremental))] * 2,
    ]


def monthly_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly row counts and revenue after an initial load and a replayed later batch."""
    output_dir = new_folder(spark, "monthly_lines")
    for delivery_id, batch_df in _deliveries(spark, data_dir):
        monthly_table.add_delivery(batch_df, output_dir, delivery_id)
    stored_df = monthly_table.read(spark, output_dir)
    return stored_df.groupBy("month").agg(
        count("*").alias("n_rows"),
        count_if(col("delivery") == "later").alias("n_added"),
        total(stored_df, "sales").alias("revenue"),
    )


MONTHLY_INCREMENTAL_LOAD_SQL = f"""
SELECT {sql.ORDER_MONTH} AS month, count(*) AS n_rows,
    count(*) FILTER (loaded_at >= TIMESTAMP '{FIRST_LOAD_UNTIL}') AS n_added, sum(sales) AS revenue
FROM order_lines GROUP BY 1"""


def corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all corrections and cancellations into the stored order lines and return the result."""
    table = MergeableTable(spark, new_folder(spark, "corrected_lines"))
    line_table.create(table, order_lines(spark, data_dir))
    line_table.apply_corrections(table, line_corrections(spark, data_dir))
    return line_table.read(table)


CORRECTIONS_UPSERT_SQL = f"FROM {sql.CORRECTED_LINES}"


def current_customers_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customers one load year at a time and return the latest record per customer ID."""
    lines_df = order_lines(spark, data_dir)
    table = MergeableTable(spark, new_folder(spark, "current_customers"))
    customer_table.create(table, lines_df.schema)
    loaded_at = col("loaded_at")
    for (year,) in sorted(lines_df.select(F.year(loaded_at)).distinct().collect()):
        # Unlike a filter on year(), a range predicate lets the scan skip files from other years.
        start, end = (
            lit(f"{y:04d}-01-01").cast("timestamp_ntz") for y in (year, year + 1)
        )
        customer_table.upsert_customers(
            table, lines_df.filter((loaded_at >= start) & (loaded_at < end))
        )
    return customer_table.read(table)


CURRENT_CUSTOMERS_MERGE_SQL = f"""
SELECT {sql.CUSTOMER_COLUMNS},
    min(loaded_at) OVER (PARTITION BY customer_id) AS first_loaded_at, loaded_at AS last_loaded_at
FROM order_lines WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at DESC, line_id DESC,
    customer_name DESC, segment DESC, country DESC, city DESC, state DESC, region DESC) = 1"""


def star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a star schema and return the fact table joined to its three dimensions, with keys."""
    output_dir = new_folder(spark, "star_schema")
    for delivery_id, batch_df in _deliveries(spark, data_dir):
        star_schema.add_delivery(batch_df, output_dir, delivery_id)
    return star_schema.read_lines(spark, output_dir)


def customer_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's name, segment and location.

    Each version includes its validity range and sales.
    """
    output_dir = new_folder(spark, "customer_history")
    for delivery_id, batch_df in _deliveries(spark, data_dir):
        customer_history.add_delivery(batch_df, output_dir, delivery_id)
    return customer_history.read(spark, output_dir)


CUSTOMER_HISTORY_JOB_SQL = f"""
WITH dated AS (
    SELECT *, {sql.ORDERED_ON} AS day, [{sql.CUSTOMER_COLUMNS}] AS profile
    FROM order_lines WHERE customer_id IS NOT NULL AND day IS NOT NULL),
days AS (
    FROM dated QUALIFY row_number() OVER (PARTITION BY customer_id, day ORDER BY loaded_at DESC,
        line_id DESC, customer_name DESC, segment DESC, country DESC, city DESC, state DESC,
        region DESC) = 1),
starts AS (
    FROM days
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY customer_id ORDER BY day)),
versions AS (
    SELECT {sql.CUSTOMER_COLUMNS}, day AS valid_from,
        lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS valid_to
    FROM starts)
SELECT versions.*, count(*) AS n_lines, sum(sales) AS total_sales
FROM dated ASOF JOIN versions ON dated.customer_id = versions.customer_id AND day >= valid_from
GROUP BY ALL"""
