"""Query plans for monthly revenue and customer trends."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analysis import corrections, trends
from tallyhouse.plans import sql_parts as sql
from tallyhouse.sources.dataset import line_corrections, order_lines
from tallyhouse.sources.warehouse import Warehouse

_DATED_LINES = f"""(
    SELECT *, date_trunc('month', {sql.ORDERED_ON}) AS first_day
    FROM order_lines WHERE first_day IS NOT NULL)"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by order month. Lines without a valid date get a null month, sorted first."""
    return trends.monthly_revenue(order_lines(spark, data_dir))


MONTHLY_REVENUE_SQL = f"""
SELECT {sql.ORDER_MONTH} AS month, sum(sales) AS revenue
FROM order_lines GROUP BY 1 ORDER BY 1 NULLS FIRST"""


def monthly_revenue_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by a month key sliced from the date string, to compare with legacy reports."""
    return trends.monthly_revenue(order_lines(spark, data_dir), positional=True)


MONTHLY_REVENUE_POSITIONAL_SQL = """
SELECT order_date[7:10] || '-' || order_date[1:2] AS month, sum(sales) AS revenue
FROM order_lines GROUP BY 1 ORDER BY 1 NULLS FIRST"""


def monthly_trend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's monthly revenue against the month and the year before, and year to date."""
    return trends.compute_monthly_trend(order_lines(spark, data_dir), "category")


MONTHLY_TREND_BY_CATEGORY_SQL = f"""
WITH sums AS (SELECT category, first_day, sum(sales) AS amount FROM {_DATED_LINES} GROUP BY ALL),
calendar AS (
    SELECT category, unnest((
        SELECT generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH) FROM sums)) AS day
    FROM (SELECT DISTINCT category FROM sums)),
filled AS (
    SELECT calendar.category, day, coalesce(amount, 0) AS revenue
    FROM calendar LEFT JOIN sums
    ON sums.category IS NOT DISTINCT FROM calendar.category AND first_day = day)
SELECT category, strftime(day, '%Y-%m') AS month, revenue,
    revenue - lag(revenue, 1) OVER series AS month_change,
    revenue - lag(revenue, 12) OVER series AS year_change,
    sum(revenue) OVER (PARTITION BY category, year(day) ORDER BY day) AS year_to_date
FROM filled WINDOW series AS (PARTITION BY category ORDER BY day)"""


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention and revenue for each first-order cohort."""
    return trends.customer_cohorts(order_lines(spark, data_dir))


CUSTOMER_COHORTS_SQL = f"""
WITH lines AS (
    SELECT *, min(first_day) OVER (PARTITION BY customer_id) AS joined
    FROM {_DATED_LINES} WHERE customer_id IS NOT NULL)
SELECT strftime(joined, '%Y-%m') AS cohort, date_diff('month', joined, first_day) AS months_since,
    count(DISTINCT customer_id) AS n_customers, cohort_size, sum(sales) AS revenue
FROM lines
JOIN (SELECT joined, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY 1)
USING (joined) GROUP BY ALL"""


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue before and after applying line corrections."""
    lines_df = order_lines(spark, data_dir)
    corrections_df = line_corrections(spark, data_dir)
    return corrections.revenue_restatement(lines_df, corrections_df)


REVENUE_RESTATEMENT_SQL = f"""
SELECT {sql.ORDER_MONTH} AS month,
    coalesce(sum(sales) FILTER (stage = 'before'), 0) AS revenue_before,
    coalesce(sum(sales) FILTER (stage = 'after'), 0) AS revenue_after,
    revenue_after - revenue_before AS difference
FROM (SELECT 'before' AS stage, * FROM order_lines
    UNION ALL SELECT 'after', * FROM {sql.CORRECTED_LINES})
GROUP BY 1"""


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and orders by month, year and overall from monthly sketches."""
    summaries_df = trends.build_monthly_summaries(order_lines(spark, data_dir))
    stored_df = Warehouse.in_scratch(spark, "summaries").replace(
        "monthly_summaries", summaries_df
    )
    return trends.estimate_distinct_by_period(stored_df)


EXACT_DISTINCT_CUSTOMERS_SQL = f"""
SELECT period, count(*) AS n_lines, count(DISTINCT customer_id) AS n_customers,
    count(DISTINCT order_id) AS n_orders
FROM (
    SELECT *, unnest([strftime(first_day, '%Y-%m'), strftime(first_day, '%Y'), 'all']) AS period
    FROM {_DATED_LINES})
GROUP BY 1"""
