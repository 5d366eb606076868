"""Customer totals, comparisons and rankings."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analysis import customers, identity, sales
from tallyhouse.analysis.customers import ID_AND_NAME_KEYS, NAME_KEYS
from tallyhouse.plans import sql_parts as sql
from tallyhouse.sources.dataset import order_lines, shop_orders
from tallyhouse.sources.warehouse import Warehouse

_NAME_TOTALS = (
    "(SELECT customer_name, sum(sales) AS total_sales FROM order_lines GROUP BY ALL)"
)
_PAIR_TOTALS = """(
    SELECT customer_id, customer_name, sum(sales) AS total_sales FROM order_lines GROUP BY ALL)"""
_ID_TOTALS = """(
    SELECT customer_id, sum(sales) AS total_sales FROM order_lines
    WHERE customer_id IS NOT NULL AND sales IS NOT NULL GROUP BY ALL)"""
_IS_ABOVE_AVERAGE = (
    "total_sales * count(total_sales) OVER () > sum(total_sales) OVER ()"
)
_RANK = "rank() OVER (ORDER BY total_sales DESC NULLS LAST)"
_BEST_FIRST = "total_sales DESC NULLS LAST, customer_name NULLS FIRST"
_WORST_FIRST = "total_sales NULLS FIRST, customer_name NULLS FIRST"


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per customer ID and name."""
    return sales.total_sales(order_lines(spark, data_dir), *ID_AND_NAME_KEYS)


CUSTOMER_TOTALS_SQL = f"FROM {_PAIR_TOTALS}"


def customers_above_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with above-average total sales, grouped by ID and name."""
    return customers.get_above_average_customers(
        order_lines(spark, data_dir), *ID_AND_NAME_KEYS
    )


CUSTOMERS_ABOVE_AVG_SQL = f"FROM {_PAIR_TOTALS} QUALIFY {_IS_ABOVE_AVERAGE}"


def customer_names_above_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with above-average total sales, grouped by name only."""
    return customers.get_above_average_customers(
        order_lines(spark, data_dir), *NAME_KEYS
    )


CUSTOMER_NAMES_ABOVE_AVG_SQL = f"FROM {_NAME_TOTALS} QUALIFY {_IS_ABOVE_AVERAGE}"


def top_ten_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customer names by total sales."""
    return sales.get_top_k_by_sales(order_lines(spark, data_dir), "customer_name", 10)


TOP_TEN_CUSTOMERS_SQL = f"FROM {_NAME_TOTALS} ORDER BY {_BEST_FIRST} LIMIT 10"


def top_five_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customer names by total sales."""
    return sales.get_top_k_by_sales(order_lines(spark, data_dir), "customer_name", 5)


TOP_FIVE_CUSTOMERS_SQL = f"FROM {_NAME_TOTALS} ORDER BY {_BEST_FIRST} LIMIT 5"


def bottom_five_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom five customer names by total sales, with null totals first."""
    return sales.get_bottom_k_by_sales(order_lines(spark, data_dir), "customer_name", 5)


BOTTOM_FIVE_CUSTOMERS_SQL = f"FROM {_NAME_TOTALS} ORDER BY {_WORST_FIRST} LIMIT 5"


def customer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customer names by total sales."""
    return customers.rank_customers(order_lines(spark, data_dir), *NAME_KEYS)


CUSTOMER_RANK_SQL = f"SELECT *, {_RANK} AS sales_rank FROM {_NAME_TOTALS}"


def customer_rank_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by total sales per ID and name. This is the recommended ranking."""
    ranks = customers.rank_customers(order_lines(spark, data_dir), *ID_AND_NAME_KEYS)
    return ranks.drop("customer_id").withColumnRenamed("sales_rank", "customer_rank")


CUSTOMER_RANK_BY_ID_SQL = f"""
SELECT * EXCLUDE (customer_id), {_RANK} AS customer_rank FROM {_PAIR_TOTALS}"""


def customer_rank_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy ranking, whose join fan-out counts a customer's sales once per location."""
    return customers.rank_customers_after_join(order_lines(spark, data_dir))


CUSTOMER_RANK_JOINED_SQL = f"""
SELECT customer_name, total_sales, {_RANK} AS customer_rank
FROM (SELECT customer_name, joined_total AS total_sales FROM {sql.joined_totals_sql("order_lines")})"""


def top_ranked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer names in the top three sales ranks, including ties."""
    return customers.get_top_ranked_customers(order_lines(spark, data_dir), 3)


TOP_RANKED_CUSTOMERS_SQL = f"{CUSTOMER_RANK_SQL} QUALIFY sales_rank <= 3"


def line_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the order lines of each customer name by descending sales."""
    return customers.line_sequence(order_lines(spark, data_dir))


LINE_SEQUENCE_SQL = """
SELECT customer_name, order_id, sales, row_number() OVER own_lines AS order_number FROM order_lines
WINDOW own_lines AS (
    PARTITION BY customer_name ORDER BY sales DESC NULLS LAST, order_id NULLS FIRST)"""


def top_line_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-value order line per customer ID, including ties."""
    return customers.top_lines(order_lines(spark, data_dir))


TOP_LINE_PER_CUSTOMER_SQL = """
FROM order_lines WHERE customer_id IS NOT NULL
QUALIFY sales = max(sales) OVER (PARTITION BY customer_id)"""


def max_line_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum order line amount per customer name."""
    activity = customers.summarize_customer_activity(
        order_lines(spark, data_dir), *NAME_KEYS
    )
    return activity.select(*NAME_KEYS, "highest_order_value")


MAX_LINE_PER_CUSTOMER_SQL = """
SELECT customer_name, max(sales) AS highest_order_value FROM order_lines GROUP BY ALL"""


def top_order_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order with the highest total per customer ID, including ties."""
    return customers.get_top_orders(order_lines(spark, data_dir))


TOP_ORDER_PER_CUSTOMER_SQL = """
SELECT customer_id, order_id, sum(sales) AS order_total, count(*) AS n_lines
FROM order_lines WHERE customer_id IS NOT NULL AND order_id IS NOT NULL GROUP BY 1, 2
QUALIFY order_total = max(order_total) OVER (PARTITION BY customer_id)"""


def single_order_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer names with exactly one order."""
    return customers.filter_by_order_count(order_lines(spark, data_dir), 1)


SINGLE_ORDER_CUSTOMERS_SQL = """
SELECT customer_name, 1::BIGINT AS total_orders
FROM order_lines GROUP BY 1 HAVING min(order_id) = max(order_id)"""


def customer_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the scorecard: sales, order count, largest line and four flags per name."""
    scorecard = customers.build_customer_scorecard(order_lines(spark, data_dir))
    return Warehouse.in_scratch(spark, "scorecard").replace(
        "customer_scorecard", scorecard
    )


CUSTOMER_SCORECARD_JOB_SQL = f"""
SELECT *, total_orders = 1 AS single_order, coalesce({_IS_ABOVE_AVERAGE}, false) AS above_average,
    row_number() OVER (ORDER BY {_BEST_FIRST}) <= 5 AS top_five,
    row_number() OVER (ORDER BY {_WORST_FIRST}) <= 5 AS bottom_five
FROM (
    SELECT customer_name, sum(sales) AS total_sales, count(DISTINCT order_id) AS total_orders,
        max(sales) AS highest_order_value
    FROM order_lines GROUP BY ALL)"""


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full Pareto curve of cumulative sales share against customer share."""
    return customers.compute_sales_concentration(order_lines(spark, data_dir))


CUSTOMER_CONCENTRATION_SQL = f"""
SELECT *, sum(total_sales) OVER downwards AS cumulative_sales,
    cume_dist() OVER downwards AS customer_share,
    cumulative_sales::DOUBLE / nullif(sum(total_sales) OVER (), 0) AS sales_share
FROM {_ID_TOTALS} WINDOW downwards AS (ORDER BY total_sales DESC)"""


def customer_spend_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign spend tiers by recursively splitting customers at the mean (head/tail breaks)."""
    return customers.assign_spend_tiers(order_lines(spark, data_dir))


CUSTOMER_SPEND_TIERS_SQL = f"""
WITH RECURSIVE reached AS (
    SELECT *, 0::BIGINT AS tier FROM {_ID_TOTALS}
    UNION ALL SELECT customer_id, total_sales, tier + 1 FROM reached QUALIFY {_IS_ABOVE_AVERAGE})
SELECT customer_id, total_sales, max(tier) AS tier FROM reached GROUP BY ALL"""


def namesake_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names with multiple customer IDs or spellings, which distort name-based reports."""
    return customers.find_ambiguous_names(order_lines(spark, data_dir))


NAMESAKE_CUSTOMERS_SQL = """
SELECT regexp_replace(trim(lower(customer_name), ' '), ' +', ' ', 'g') AS name_key,
    count(DISTINCT customer_id) AS n_ids, count(DISTINCT customer_name) AS n_spellings,
    sum(sales) AS total_sales
FROM order_lines WHERE name_key <> '' GROUP BY 1 HAVING n_ids > 1 OR n_spellings > 1"""


def customer_identity_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each customer record to a buyer, allowing for misspellings and name changes."""
    return identity.match_buyers(order_lines(spark, data_dir))


def buyer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank resolved buyers by total sales across all their IDs, names and anonymous order lines."""
    return identity.rank_buyers(customer_identity_match(spark, data_dir))


def shop_buyer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each web shop account and guest to a buyer."""
    return identity.match_shop_buyers(shop_orders(spark, data_dir))
