"""Customer spend analysis.

Grouping by name merges customers who share a name; grouping by id and name keeps them separate.
In column names, "order value" means the amount of a single line unless documented otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    size,
    when,
)

from tallyhouse.analysis.dimensions import build_customer_table_with_sales
from tallyhouse.analysis.sales import total_sales
from tallyhouse.functions.columns import mean_threshold, present, total
from tallyhouse.functions.numbers import safe_divide
from tallyhouse.functions.text import name_key
from tallyhouse.operators import filters, ranking
from tallyhouse.operators.aggregates import sum_by_keys, union_all
from tallyhouse.operators.skew import Lookup
from tallyhouse.sources.scratch import checkpoint, materialize

NAME_KEYS = ("customer_name",)
ID_AND_NAME_KEYS = ("customer_id", "customer_name")


def get_above_average_customers(lines: DataFrame, *keys: str) -> DataFrame:
    """Return the customers whose total sales exceed the mean across all customers."""
    return filters.above_average(checkpoint(total_sales(lines, *keys)), "total_sales")


def rank_customers(lines: DataFrame, *keys: str) -> DataFrame:
    """Compute ``total_sales`` and ``sales_rank`` for each customer."""
    return ranking.rank_by(total_sales(lines, *keys), "total_sales", "sales_rank")


def get_top_ranked_customers(lines: DataFrame, k: int) -> DataFrame:
    """Return the customer names ranked ``k`` or better. Ties may yield more than ``k`` rows."""
    totals = checkpoint(total_sales(lines, *NAME_KEYS))
    return ranking.top_ranks(totals, "total_sales", k, "sales_rank")


def compute_joined_totals(
    lines: DataFrame, customer_table: DataFrame | None = None
) -> DataFrame:
    """Compute the actual ``total_sales`` and the ``joined_total`` per customer id and name.

    ``joined_total`` is the sum after joining the customer table to the lines on id alone: the id's
    sales across all names, multiplied by the number of rows for that id and name in the table.
    Both sides are pre-aggregated, so a high-volume customer with many locations causes no join
    fan-out. Pass ``customer_table`` if it has already been derived from these lines.
    """
    row_counter = lit(1).alias("n_rows")
    if customer_table is None:
        combined = build_customer_table_with_sales(lines).select("*", row_counter)
    else:
        amounts = lines.select(*ID_AND_NAME_KEYS, "sales")
        combined = union_all(
            amounts, customer_table.select(*ID_AND_NAME_KEYS, row_counter)
        )
    totals = checkpoint(
        combined.groupBy(*ID_AND_NAME_KEYS).agg(
            total(combined, "sales").alias("total_sales"),
            F.sum("n_rows").alias("n_rows"),
        )
    )
    with_id = totals.filter(col("customer_id").isNotNull())
    joined_total = col("id_total") * col("n_rows")
    return (
        Lookup(
            sum_by_keys(with_id, ["customer_id"], "total_sales", "id_total"),
            ["customer_id"],
        )
        .join(totals, "left")
        .select(*ID_AND_NAME_KEYS, "total_sales", joined_total.alias("joined_total"))
    )


def rank_customers_after_join(lines: DataFrame) -> DataFrame:
    """Return the legacy ranking, based on totals inflated by join fan-out and sorted by rank.

    Prefer :func:`rank_customers`; this version overstates customers with multiple locations.
    """
    joined = compute_joined_totals(lines.filter(col("customer_id").isNotNull()))
    totals = joined.select(*ID_AND_NAME_KEYS, col("joined_total").alias("total_sales"))
    ranks = ranking.rank_by(totals, "total_sales", "customer_rank")
    return ranks.drop("customer_id").orderBy("customer_rank")


def compare_customer_rankings(lines: DataFrame, customer_table: DataFrame) -> DataFrame:
    """Return each customer's actual and post-join total and rank, with an above-average flag."""
    ranks = ranking.rank_by(
        compute_joined_totals(lines, customer_table), "total_sales", "sales_rank"
    )
    ranks = ranking.rank_by(ranks, "joined_total", "joined_rank")
    return ranks.select(
        *ID_AND_NAME_KEYS,
        "total_sales",
        filters.is_above_average(ranks, "total_sales").alias("above_average"),
        "sales_rank",
        "joined_total",
        when(col("customer_id").isNotNull(), col("joined_rank")).alias("joined_rank"),
    )


def summarize_customer_activity(lines: DataFrame, *keys: str) -> DataFrame:
    """Compute total sales, exact distinct order count and maximum line amount per customer."""
    return lines.groupBy(*keys).agg(
        total(lines, "sales").alias("total_sales"),
        count_distinct("order_id").alias("total_orders"),
        F.max(present(lines, "sales")).alias("highest_order_value"),
    )


def filter_by_order_count(lines: DataFrame, n_orders: int) -> DataFrame:
    """Return the customer names with exactly ``n_orders`` orders."""
    counts = summarize_customer_activity(lines, *NAME_KEYS).select(
        *NAME_KEYS, "total_orders"
    )
    return counts.filter(col("total_orders") == n_orders)


def build_customer_scorecard(lines: DataFrame) -> DataFrame:
    """Summarise activity by name, with single-order, above-average and top/bottom-five flags."""
    activity = checkpoint(summarize_customer_activity(lines, *NAME_KEYS))
    return activity.withColumns(
        {
            "single_order": col("total_orders") == 1,
            "above_average": filters.is_above_average(activity, "total_sales"),
            "top_five": ranking.is_in_top_k(activity, "total_sales", 5, *NAME_KEYS),
            "bottom_five": ranking.is_in_top_k(
                activity, "total_sales", 5, *NAME_KEYS, smallest=True
            ),
        }
    )


def line_sequence(lines: DataFrame) -> DataFrame:
    """Number the lines of each customer name by descending amount, then ascending order id."""
    sort_cols = [present(lines, "sales").desc(), col("order_id")]
    projected = lines.select(*NAME_KEYS, "order_id", "sales")
    return ranking.row_number_by_group(projected, NAME_KEYS, sort_cols, "order_number")


def top_lines(lines: DataFrame) -> DataFrame:
    """Return the highest-value line for each customer id, including ties."""
    return ranking.max_rows_per_group(lines, "customer_id", "sales")


def get_top_orders(lines: DataFrame) -> DataFrame:
    """Return the order with the highest total for each customer id, including ties."""
    orders = (
        filters.filter_not_missing(lines, "customer_id", "order_id")
        .groupBy("customer_id", "order_id")
        .agg(total(lines, "sales").alias("order_total"), count("*").alias("n_lines"))
    )
    return ranking.max_rows_per_group(checkpoint(orders), "customer_id", "order_total")


def compute_sales_concentration(lines: DataFrame) -> DataFrame:
    """Compute cumulative customer and sales shares (a Pareto curve) by descending spend."""
    return ranking.with_cumulative_stats(
        _aggregate_customer_sales(lines), "total_sales"
    ).select(
        "customer_id",
        "total_sales",
        col("sum_through").alias("cumulative_sales"),
        safe_divide(col("rows_through"), col("rows_in_all")).alias("customer_share"),
        safe_divide(col("sum_through"), col("sum_in_all")).alias("sales_share"),
    )


def assign_spend_tiers(lines: DataFrame) -> DataFrame:
    """Assign customers to spend tiers using head/tail breaks.

    The top tier is repeatedly split at its mean until no customer exceeds that mean. Each tier is
    a range of totals, so an iteration only needs to compute the next threshold.
    """
    totals = top_tier = materialize(_aggregate_customer_sales(lines))
    spend = col("total_sales")
    thresholds = []
    while True:
        threshold, max_spend = top_tier.agg(
            mean_threshold(totals, "total_sales"), F.max(spend)
        ).first()
        if threshold is None or max_spend <= threshold or threshold in thresholds:
            break
        thresholds.append(threshold)
        top_tier = totals.filter(spend > threshold)
    exceeded = F.filter(
        array(*map(lit, thresholds)), lambda threshold: spend > threshold
    )
    return totals.withColumn("tier", size(exceeded).cast("long"))


def find_ambiguous_names(lines: DataFrame) -> DataFrame:
    """Find normalised names that map to multiple customer ids or have multiple spellings."""
    return (
        total_sales(lines, *ID_AND_NAME_KEYS)
        .groupBy(name_key(col("customer_name")).alias("name_key"))
        .agg(
            count_distinct("customer_id").alias("n_ids"),
            count_distinct("customer_name").alias("n_spellings"),
            F.sum("total_sales").alias("total_sales"),
        )
        .filter((col("name_key") != "") & (greatest("n_ids", "n_spellings") > 1))
    )


def _aggregate_customer_sales(lines: DataFrame) -> DataFrame:
    return total_sales(
        filters.filter_not_missing(lines, "customer_id", "sales"), "customer_id"
    )
