"""Impact of corrections on sales lines. Only the latest change to each line applies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number, when, zeroifnull

from tallyhouse.analysis.trends import get_order_month
from tallyhouse.functions.columns import total
from tallyhouse.operators.aggregates import union_all
from tallyhouse.operators.skew import Lookup

DELETE = "delete"


def newest_changes(changes: DataFrame) -> DataFrame:
    """Return the change with the highest ``change_id`` for each line. Null ids rank lowest."""
    # Spark also applies the row-number limit before the shuffle, so hot keys do not cause skew.
    latest_first = Window.partitionBy("line_id").orderBy(desc("change_id"))
    numbered = changes.withColumn("_age", row_number().over(latest_first))
    return numbered.filter(col("_age") == 1).drop("_age")


def revenue_restatement(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute monthly revenue before and after the changes, in a single scan of ``lines``."""
    latest = newest_changes(changes)
    changed_ids = Lookup(
        latest.select("line_id", lit(True).alias("is_replaced")), ["line_id"]
    )
    reported = changed_ids.join(
        lines.select("line_id", get_order_month(lines), "sales"), "left"
    ).select(
        "month",
        col("sales").alias("before"),
        when(col("is_replaced").isNull(), col("sales")).alias("after"),
    )
    upserts = latest.filter(col("change_kind") != DELETE)
    amounts = union_all(
        reported, upserts.select(get_order_month(upserts), col("sales").alias("after"))
    )
    return (
        amounts.groupBy("month")
        .agg(
            zeroifnull(total(amounts, "before")).alias("revenue_before"),
            zeroifnull(total(amounts, "after")).alias("revenue_after"),
        )
        .withColumn("difference", col("revenue_after") - col("revenue_before"))
    )
