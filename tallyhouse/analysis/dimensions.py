"""Customer, order and product dimension tables derived from the denormalised sales lines.

Each table holds the distinct combinations of its columns, so its id is *not* a unique key: a
customer with orders in two cities has two rows, and joining on the id duplicates their lines.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    lit,
    map_from_arrays,
    when,
)

from tallyhouse.functions.columns import total
from tallyhouse.functions.dates import as_date
from tallyhouse.functions.numbers import safe_divide
from tallyhouse.operators.aggregates import union_labelled
from tallyhouse.operators.quality import duplicate_keys
from tallyhouse.operators.quantiles import interpolated_quantile
from tallyhouse.operators.skew import Lookup
from tallyhouse.sources.scratch import checkpoint

# Columns of each dimension table, with the id column first.
DIMENSIONS = {
    "customers": [
        "customer_id",
        "customer_name",
        "segment",
        "country",
        "city",
        "state",
        "region",
    ],
    "orders": ["order_id", "order_date", "ship_date", "ship_mode", "customer_id"],
    "products": ["product_id", "category", "sub_category", "product_name"],
}


def dimension(lines: DataFrame, name: str) -> DataFrame:
    """Build the ``customers``, ``orders`` or ``products`` dimension table."""
    return lines.select(*DIMENSIONS[name]).distinct()


def find_key_conflicts(lines: DataFrame) -> DataFrame:
    """Find ids with conflicting attribute values in each dimension. Null counts as a value."""
    rows = checkpoint(
        union_labelled(
            {n: _get_keyed_attributes(lines, n) for n in DIMENSIONS}, "dimension"
        )
    )
    key_cols = ["dimension", "id_value"]
    # Most ids are unique, so only explode the attributes of duplicate keys.
    return (
        Lookup(duplicate_keys(rows, key_cols), key_cols)
        .join(rows, "semi")
        .select(*key_cols, explode("attributes").alias("attribute", "value"))
        .groupBy(*key_cols, "attribute", "value")
        .count()
        .groupBy(*key_cols, "attribute")
        .agg(F.count("*").alias("n_values"), F.sum("count").alias("n_dimension_rows"))
        .filter(col("n_values") > 1)
    )


def _get_keyed_attributes(lines: DataFrame, name: str) -> DataFrame:
    """Return the dimension rows with a non-null id as ``id_value`` and an ``attributes`` map."""
    key, *attributes = DIMENSIONS[name]
    values = array(*(col(attribute).cast("string") for attribute in attributes))
    return dimension(lines.filter(col(key).isNotNull()), name).select(
        col(key).cast("string").alias("id_value"),
        map_from_arrays(lit(attributes), values).alias("attributes"),
    )


def build_customer_table_with_sales(lines: DataFrame) -> DataFrame:
    """Build the customer dimension with ``n_lines`` and ``sales`` aggregated for each row."""
    return lines.groupBy(*DIMENSIONS["customers"]).agg(
        F.count("*").alias("n_lines"), total(lines, "sales").alias("sales")
    )


def compute_join_fanout(lines: DataFrame) -> DataFrame:
    """Measure how joining the customer table to the lines inflates rows and sales per customer.

    The join cardinality is computed from row counts, without executing the join.
    """
    fanout = col("n_dimension_rows")
    return (
        build_customer_table_with_sales(lines.filter(col("customer_id").isNotNull()))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n_dimension_rows"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("sales").alias("true_total"),
        )
        .filter(fanout > 1)
        .select(
            "customer_id",
            fanout,
            "n_lines",
            (fanout * col("n_lines")).alias("n_joined_rows"),
            "true_total",
            (fanout * col("true_total")).alias("joined_total"),
        )
    )


def shipping_delay_by_mode(orders: DataFrame) -> DataFrame:
    """Summarise the days from order to shipment for each ship mode in the order table.

    Shipments with an invalid date or a negative delay are counted separately and excluded from
    the statistics. The exact median uses a histogram of days, whose size the date range bounds.
    """
    delay = datediff(as_date(orders, "ship_date"), as_date(orders, "order_date"))
    days = col("days")
    count = col("count")
    valid_count = col("timed")
    mode_window = Window.partitionBy("ship_mode")
    histogram = (
        orders.groupBy("ship_mode", delay.cast("long").alias("days"))
        .count()
        .withColumn("timed", when(days >= 0, count))
        .withColumn("through", F.sum(valid_count).over(mode_window.orderBy(days)))
        .withColumn("n_timed", F.sum(valid_count).over(mode_window))
    )
    median = interpolated_quantile(
        0.5, days, valid_count, col("through"), col("n_timed")
    )
    return histogram.groupBy("ship_mode").agg(
        F.sum(count).alias("n_shipments"),
        F.sum(when(days.isNull(), count).otherwise(0)).alias("n_undated"),
        F.sum(when(days < 0, count).otherwise(0)).alias("n_early"),
        safe_divide(F.sum(days * valid_count), F.sum(valid_count)).alias("mean_days"),
        median.alias("median_days"),
        F.max(when(days >= 0, days)).alias("max_days"),
    )
