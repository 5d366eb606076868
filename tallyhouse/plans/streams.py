"""Streaming jobs. Each processes all available input, then returns the contents of its sink."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import sql_parts as sql
from tallyhouse.sources import archive
from tallyhouse.sources.csv_format import SALES_FILES
from tallyhouse.sources.dataset import listings, stream_table
from tallyhouse.sources.scratch import new_folder
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import dedup, ingest, sinks, totals


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest streaming sales records exactly once, retaining their source file names."""
    records_df = archive.as_records(
        stream_table(spark, data_dir, archive.SALES), SALES_FILES
    )
    output_dir = new_folder(spark, "ingest")
    ingest.start_ingest(records_df, SALES_FILES, output_dir).awaitTermination()
    return ingest.ingested_rows(spark, output_dir)


STREAM_CSV_INGEST_SQL = f"""
SELECT * EXCLUDE (verdict) FROM {sql.VALIDATED_SALES_RECORDS} WHERE verdict = 'loaded'"""


def stream_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean streaming listings using stored imputation values, then deduplicate them."""
    stream_df = stream_table(spark, data_dir, "listings")
    history_df = listings(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, "clean_stream")
    dedup.start_cleaning_listings(
        stream_df, history_df, warehouse, "cleaned"
    ).awaitTermination()
    return sinks.read_appended(spark, warehouse.path("cleaned"))


STREAM_CLEAN_LISTINGS_SQL = f"FROM {sql.clean_listings_sql('listings')}"


def stream_drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streaming order lines, no matter how late a duplicate arrives."""
    lines_df = stream_table(spark, data_dir, "order_lines")
    output_dir = new_folder(spark, "distinct")
    dedup.start_distinct_lines(lines_df, output_dir).awaitTermination()
    return sinks.read_appended(spark, output_dir)


STREAM_DROP_DUPLICATES_SQL = "SELECT DISTINCT * EXCLUDE (loaded_at) FROM order_lines"


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running line counts and revenue by order month and region."""
    lines_df = stream_table(spark, data_dir, "order_lines")
    output_dir = new_folder(spark, "revenue")
    totals.start_monthly_revenue(lines_df, output_dir).awaitTermination()
    return sinks.read_upserted(spark, output_dir)


STREAM_MONTHLY_REVENUE_SQL = f"""
SELECT {sql.ORDER_MONTH} AS month, region, count(*) AS n_lines, sum(sales) AS revenue
FROM order_lines GROUP BY 1, 2"""


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each customer's running sales total, order count and maximum line amount."""
    lines_df = stream_table(spark, data_dir, "order_lines")
    output_dir = new_folder(spark, "customers")
    totals.start_customer_totals(lines_df, output_dir).awaitTermination()
    return sinks.read_upserted(spark, output_dir)


STREAM_CUSTOMER_TOTALS_SQL = """
SELECT customer_id, customer_name, sum(sales) AS total_sales,
    count(DISTINCT order_id) AS total_orders, max(sales) AS highest_order_value
FROM order_lines GROUP BY ALL"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain counts of rows, missing values, invalid dates and late arrivals per load date."""
    lines_df = stream_table(spark, data_dir, "order_lines")
    output_dir = new_folder(spark, "quality")
    totals.start_quality_monitor(lines_df, output_dir).awaitTermination()
    return sinks.read_upserted(spark, output_dir)


STREAM_QUALITY_MONITOR_SQL = f"""
SELECT load_date, count(*) AS n_rows, count(*) - count(customer_name) AS missing_customer_names,
    count(*) - count(product_name) AS missing_product_names,
    count(*) - count(sales) AS missing_sales, count(*) - count(ordered_on) AS n_bad_dates,
    count(*) FILTER (load_date - ordered_on > 7) AS n_late
FROM (SELECT *, loaded_at::DATE AS load_date, {sql.ORDERED_ON} AS ordered_on FROM order_lines)
GROUP BY 1"""
