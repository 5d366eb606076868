"""Market basket analysis and entity resolution for products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallyhouse.analysis.sales import total_sales
from tallyhouse.operators.aggregates import sum_by_keys
from tallyhouse.operators.baskets import find_frequent_pairs
from tallyhouse.operators.components import group_by_shared_keys
from tallyhouse.operators.skew import Lookup
from tallyhouse.sources.scratch import checkpoint


def find_copurchased_products(lines: DataFrame) -> DataFrame:
    """Return the product pairs that co-occur in at least two orders, with their lift."""
    pairs = find_frequent_pairs(lines, basket="order_id", item="product_id")
    return pairs.withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})


def resolve_product_identities(lines: DataFrame) -> DataFrame:
    """Map each product id to its connected component of ids linked by shared names.

    A renamed product keeps its id and a renumbered product keeps its name, so each component is
    one product and ``group_sales`` is its actual total. Null and empty names do not create links.
    """
    with_id = lines.filter(col("product_id").isNotNull())
    id_name_totals = checkpoint(total_sales(with_id, "product_id", "product_name"))
    with_name = id_name_totals.filter(col("product_name") != "")
    groups = Lookup(
        group_by_shared_keys(with_name, "product_id", "product_name"), ["product_id"]
    )
    products = groups.join(
        sum_by_keys(id_name_totals, ["product_id"], "total_sales", "sales"), "left"
    )
    group_totals = (
        products.filter(col("group_id").isNotNull())
        .groupBy("group_id")
        .agg(count("*").alias("group_size"), F.sum("sales").alias("group_sales"))
    )
    return (
        Lookup(group_totals, ["group_id"])
        .join(products, "left")
        .select(
            "product_id",
            coalesce("group_id", "product_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            coalesce("group_sales", "sales").alias("group_sales"),
        )
    )
