"""Streaming aggregations over sales lines.

None uses a watermark, so late data is always included. Read the results with
:func:`tallyhouse.streaming.sinks.read_upserted`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.analysis import validation
from tallyhouse.analysis.customers import ID_AND_NAME_KEYS
from tallyhouse.analysis.trends import get_order_month
from tallyhouse.functions.columns import present, total
from tallyhouse.operators.aggregates import union_all
from tallyhouse.session import fixed_partitions
from tallyhouse.streaming.dedup import first_sightings
from tallyhouse.streaming.sinks import start_upserting


def start_monthly_revenue(
    lines: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain line counts and revenue by order month and region; late lines update their month."""
    totals_df = lines.groupBy(get_order_month(lines), "region").agg(
        count("*").alias("n_lines"), total(lines, "sales").alias("revenue")
    )
    return start_upserting(
        totals_df, ["month", "region"], path, n_buckets=1, interval=interval
    )


def start_quality_monitor(
    lines: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain counts of rows, missing values, invalid dates and late lines per load date."""
    metrics_df = validation.compute_daily_quality_metrics(lines)
    return start_upserting(
        metrics_df, ["load_date"], path, n_buckets=1, interval=interval
    )


def start_customer_totals(
    lines: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each customer's total sales, exact distinct order count and maximum line amount.

    Orders are deduplicated before counting. State holds one entry per order instead of one set per
    customer, so a high-volume customer's orders are spread across all partitions.
    """
    orders_df = lines.filter(col("order_id").isNotNull()).select(
        *ID_AND_NAME_KEYS, "order_id"
    )
    events_df = union_all(
        lines.select(*ID_AND_NAME_KEYS, "sales"), first_sightings(orders_df)
    )
    totals_df = events_df.groupBy(*ID_AND_NAME_KEYS).agg(
        total(events_df, "sales").alias("total_sales"),
        count("order_id").alias("total_orders"),
        F.max(present(events_df, "sales")).alias("highest_order_value"),
    )
    n_buckets = fixed_partitions(lines.sparkSession)
    return start_upserting(totals_df, ID_AND_NAME_KEYS, path, n_buckets, interval)
