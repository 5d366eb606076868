"""Sales over time. Lines are attributed to their order month, even if they arrive late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    lag,
    lit,
    sequence,
    substring,
    zeroifnull,
)

from tallyhouse.functions import dates
from tallyhouse.operators import sketches
from tallyhouse.operators.aggregates import sum_by_keys, union_all
from tallyhouse.sources.scratch import checkpoint


def get_order_month(lines: DataFrame) -> Column:
    """Return the order ``month`` as ``yyyy-MM``, or null if the date is missing or invalid."""
    return dates.format_month(dates.as_date(lines, "order_date")).alias("month")


def filter_valid_order_dates(lines: DataFrame) -> DataFrame:
    """Keep the lines with a valid order date and add the parsed date as ``ordered_on``."""
    with_date = lines.withColumn("ordered_on", dates.as_date(lines, "order_date"))
    return with_date.filter(col("ordered_on").isNotNull())


def monthly_revenue(lines: DataFrame, positional: bool = False) -> DataFrame:
    """Compute ``revenue`` by ascending ``month``. Lines without a valid date get a null month.

    ``positional`` slices the month from the date string without validation, as legacy reports did.
    """
    month = (
        dates.positional_month(col("order_date"))
        if positional
        else get_order_month(lines)
    )
    return sum_by_keys(lines, [month.alias("month")], "sales", "revenue").orderBy(
        "month"
    )


def fill_missing_months(
    monthly: DataFrame, key: str, first_month: Column, last_month: Column
) -> DataFrame:
    """Ensure each ``key`` has a row for every ``month_no`` from ``first_month`` to ``last_month``.

    All other columns are treated as measures and zero-filled. Years have four digits, which bounds
    the number of generated months.
    """
    measures = [name for name in monthly.columns if name not in (key, "month_no")]
    month_spine = (
        monthly.select(key)
        .distinct()
        .select(key, sequence(first_month, last_month).alias("months"))
        .select(key, explode("months").alias("month_no"))
    )
    return (
        union_all(monthly, month_spine)
        .groupBy(key, "month_no")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in measures))
    )


def compute_monthly_trend(lines: DataFrame, key: str) -> DataFrame:
    """Gapless monthly revenue for each ``key``, with its changes and the year's running total.

    A change against a month before the first one is null.
    """
    month_no = dates.to_month_index(col("ordered_on")).alias("month_no")
    monthly = checkpoint(
        sum_by_keys(
            filter_valid_order_dates(lines), [key, month_no], "sales", "revenue"
        )
    )
    first_month, last_month = (
        monthly.agg(agg_fn("month_no")).scalar() for agg_fn in (F.min, F.max)
    )
    key_window = Window.partitionBy(key).orderBy("month_no")
    ytd_window = Window.partitionBy(key, floor(col("month_no") / 12)).orderBy(
        "month_no"
    )
    revenue = col("revenue")
    return fill_missing_months(monthly, key, first_month, last_month).select(
        key,
        dates.format_month_index(col("month_no")).alias("month"),
        revenue,
        (revenue - lag(revenue, 1).over(key_window)).alias("month_change"),
        (revenue - lag(revenue, 12).over(key_window)).alias("year_change"),
        F.sum(revenue).over(ytd_window).alias("year_to_date"),
    )


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """Compute active customers and revenue by first-order cohort and months since first order.

    Both window partitions hold at most one row per month, so their size is bounded by the date
    range and high-volume customers do not cause skew.
    """
    month_no = dates.to_month_index(col("ordered_on")).alias("month_no")
    valid_lines = filter_valid_order_dates(lines).filter(col("customer_id").isNotNull())
    return (
        sum_by_keys(valid_lines, ["customer_id", month_no], "sales", "revenue")
        .withColumn(
            "first_month", F.min("month_no").over(Window.partitionBy("customer_id"))
        )
        .groupBy("first_month", "month_no")
        .agg(count("*").alias("n_customers"), F.sum("revenue").alias("revenue"))
        .select(
            dates.format_month_index(col("first_month")).alias("cohort"),
            (col("month_no") - col("first_month")).cast("long").alias("months_since"),
            "n_customers",
            # Every customer is active in the cohort's first month, so the max is the cohort size.
            F.max("n_customers")
            .over(Window.partitionBy("first_month"))
            .alias("cohort_size"),
            "revenue",
        )
    )


def build_monthly_summaries(lines: DataFrame) -> DataFrame:
    """Build monthly line counts and mergeable distinct-count sketches of customers and orders."""
    with_month = lines.withColumn("month", get_order_month(lines))
    summaries = sketches.distinct_sketches(
        with_month, ["month"], ["customer_id", "order_id"]
    )
    return summaries.filter(col("month").isNotNull())


def estimate_distinct_by_period(summaries: DataFrame) -> DataFrame:
    """Count lines and estimate distinct customers and orders for each month, year and ``all``.

    A month may have multiple rows from :func:`build_monthly_summaries`, such as one per batch.
    """
    periods = array("month", substring("month", 1, 4), lit("all"))
    return (
        summaries.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_lines"),
            sketches.distinct_estimate(col("customer_id")).alias("n_customers"),
            sketches.distinct_estimate(col("order_id")).alias("n_orders"),
        )
    )
