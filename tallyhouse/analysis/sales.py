"""Sales by region, category and product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    get,
    grouping_id,
    lit,
    zeroifnull,
)

from tallyhouse.functions.columns import present, total
from tallyhouse.functions.numbers import safe_divide
from tallyhouse.operators import filters, ranking
from tallyhouse.operators.aggregates import sum_by_keys, union_all
from tallyhouse.operators.skew import Lookup
from tallyhouse.sources.scratch import checkpoint

# Default filter values for the standard region, category and large-sale extracts.
FOCUS_REGION = "West"
FOCUS_CATEGORY = "Technology"
LARGE_SALE_THRESHOLD = 1000

# Aggregation levels of the region/category cube, indexed by Spark's grouping id.
_CUBE_LEVELS = ["both", "region", "category", "all"]


def in_region(lines: DataFrame, region: str = FOCUS_REGION) -> DataFrame:
    """Return the lines that exactly match ``region``."""
    return filters.filter_equal(lines, "region", region)


def in_category(lines: DataFrame, category: str = FOCUS_CATEGORY) -> DataFrame:
    """Return the lines that exactly match the product ``category``."""
    return filters.filter_equal(lines, "category", category)


def large_lines(lines: DataFrame, threshold: float = LARGE_SALE_THRESHOLD) -> DataFrame:
    """Return the lines whose sales amount is strictly greater than ``threshold``."""
    return filters.filter_above(lines, "sales", threshold)


def total_sales(lines: DataFrame, *keys: str) -> DataFrame:
    """Compute ``total_sales`` grouped by ``keys``."""
    return sum_by_keys(lines, keys, "sales", "total_sales")


def get_sorted_sales_totals(lines: DataFrame, key: str) -> DataFrame:
    """Return ``total_sales`` per ``key``, sorted in descending order with nulls last."""
    return total_sales(lines, key).orderBy(desc("total_sales"), key)


def get_top_k_by_sales(lines: DataFrame, key: str, k: int) -> DataFrame:
    """Return the top ``k`` values of ``key`` by total sales, breaking ties by ascending key."""
    return ranking.top_k(total_sales(lines, key), "total_sales", k, [key])


def get_bottom_k_by_sales(lines: DataFrame, key: str, k: int) -> DataFrame:
    """Return the bottom ``k`` values of ``key`` by total sales, with null totals first."""
    return ranking.top_k(
        total_sales(lines, key), "total_sales", k, [key], smallest=True
    )


def category_stats(lines: DataFrame) -> DataFrame:
    """Compute the mean line amount and total quantity (null on 64-bit overflow) per category."""
    total_quantity = F.sum(col("quantity").cast("decimal(38,0)"))
    return lines.groupBy("category").agg(
        safe_divide(total(lines, "sales"), count(present(lines, "sales"))).alias(
            "average_sales"
        ),
        total_quantity.try_cast("long").alias("total_quantity"),
    )


def region_category_cube(lines: DataFrame) -> DataFrame:
    """Build a cube of sales, distinct orders and distinct customers by region and category.

    ``level`` identifies the row's grouping set, which distinguishes a subtotal from a group with
    a null key. ``share`` is the row's fraction of total sales.
    """
    keys = ["region", "category"]

    def build_cube(df: DataFrame, measure: Column) -> DataFrame:
        return df.cube(*keys).agg(grouping_id().cast("int").alias("level"), measure)

    def build_distinct_count_cube(input_col: str, output_col: str) -> DataFrame:
        # Deduplicate first, because the cube expands each row into four grouping sets.
        return build_cube(
            lines.select(*keys, input_col).distinct(),
            count_distinct(input_col).alias(output_col),
        )

    group_totals = checkpoint(total_sales(lines, *keys))
    grand_total = group_totals.agg(F.sum("total_sales"))
    measures = union_all(
        build_cube(group_totals, F.sum("total_sales").alias("total_sales")),
        build_distinct_count_cube("order_id", "n_orders"),
        build_distinct_count_cube("customer_id", "n_customers"),
        # A cube over empty input has no grand-total row, so add one explicitly.
        grand_total.select(lit(_CUBE_LEVELS.index("all")).alias("level")),
    )
    return (
        measures.groupBy(get(lit(_CUBE_LEVELS), col("level")).alias("level"), *keys)
        .agg(
            F.max("total_sales").alias("total_sales"),
            zeroifnull(F.max("n_orders")).alias("n_orders"),
            zeroifnull(F.max("n_customers")).alias("n_customers"),
        )
        .withColumn("share", safe_divide(col("total_sales"), grand_total.scalar()))
    )


def top_products_per_group(lines: DataFrame, k: int = 3) -> DataFrame:
    """Return the products ranked ``k`` or better per region and category, with their ``share``."""
    group_cols = ["region", "category"]
    valid_lines = filters.filter_not_missing(lines, "product_id", "sales")
    product_totals = checkpoint(total_sales(valid_lines, *group_cols, "product_id"))
    top_products = ranking.top_ranks(
        product_totals, "total_sales", k, "sales_rank", by=group_cols
    )
    return (
        Lookup(
            sum_by_keys(product_totals, group_cols, "total_sales", "group_sales"),
            group_cols,
        )
        .join(top_products)
        .withColumn("share", safe_divide(col("total_sales"), col("group_sales")))
        .drop("group_sales")
    )
