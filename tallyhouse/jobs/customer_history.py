"""Incrementally maintained SCD Type 2 history of each customer's name, segment and location.

A late-arriving line can split a version or merge two, which cannot be determined from the versions
alone. Each delivery is therefore also stored aggregated by customer and day, and the history of
only the affected customers is rebuilt from these daily aggregates.
"""

import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, struct, when

from tallyhouse.analysis.dimensions import DIMENSIONS
from tallyhouse.analysis.trends import filter_valid_order_dates
from tallyhouse.functions.columns import prepare_for_sum
from tallyhouse.operators.skew import Lookup
from tallyhouse.session import fixed_partitions
from tallyhouse.sources.mergeable import MergeableTable, hash_buckets
from tallyhouse.sources.receipts import DeliveryLog

_KEY, *_PROFILE = DIMENSIONS["customers"]


def add_delivery(lines: DataFrame, path: str, delivery: str) -> None:
    """Update the history from lines that have a customer id and a valid order date.

    Deliveries can arrive in any order. Already committed deliveries are skipped, and interrupted
    ones are safe to retry.
    """
    spark = lines.sparkSession
    delivery_log = DeliveryLog(lines.sparkSession, path)
    if delivery_log.holds(delivery, lines):
        return

    delivery_dir = f"{delivery}-{uuid.uuid4().hex}"
    daily_paths = [
        posixpath.join(path, "days", name)
        for name in (delivery_dir, *delivery_log.folders())
    ]
    daily_records = _aggregate_by_day(_extract_customer_records(lines))
    daily_records.write.parquet(daily_paths[0])
    reader = spark.read.schema(daily_records.schema)
    affected_keys = Lookup(
        reader.parquet(daily_paths[0]).select(_KEY).distinct(), [_KEY]
    )
    versions = _build_scd2_versions(
        _aggregate_by_day(affected_keys.join(reader.parquet(*daily_paths), "semi"))
    )

    table = _open_history_table(spark, path)
    if not table.exists():
        table.create_empty(
            versions.schema, hash_buckets([_KEY], fixed_partitions(spark))
        )
    table.merge(versions, [_KEY])
    delivery_log.confirm(delivery, lines, delivery_dir)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Return each version with its line count, sales and ``valid_from``/``valid_to`` range."""
    return _open_history_table(spark, path).read()


def _open_history_table(spark: SparkSession, path: str) -> MergeableTable:
    return MergeableTable(spark, posixpath.join(path, "versions"))


def _extract_customer_records(lines: DataFrame) -> DataFrame:
    return filter_valid_order_dates(lines.filter(col(_KEY).isNotNull())).select(
        _KEY,
        "ordered_on",
        struct("loaded_at", "line_id", struct(*_PROFILE).alias("profile")).alias(
            "latest"
        ),
        lit(1).alias("n_lines"),
        prepare_for_sum(lines, "sales").alias("total_sales"),
    )


def _aggregate_by_day(records: DataFrame) -> DataFrame:
    """Aggregate to one row per customer and day, keeping the most recently loaded profile."""
    return records.groupBy(_KEY, "ordered_on").agg(
        F.max("latest").alias("latest"), *_build_total_aggregates()
    )


def _build_scd2_versions(daily_records: DataFrame) -> DataFrame:
    # With one row per customer and day, window partitions stay small even for high-volume accounts.
    customer_window = Window.partitionBy(_KEY)
    date_window = customer_window.orderBy("ordered_on")
    profile = col("latest.profile")
    return (
        daily_records.withColumn(
            "is_new", ~profile.eqNullSafe(lag(profile).over(date_window))
        )
        .withColumn(
            "valid_from",
            F.max(when(col("is_new"), col("ordered_on"))).over(date_window),
        )
        .groupBy(_KEY, *(profile[name].alias(name) for name in _PROFILE), "valid_from")
        .agg(*_build_total_aggregates())
        .withColumn(
            "valid_to", lead("valid_from").over(customer_window.orderBy("valid_from"))
        )
        .select(_KEY, *_PROFILE, "valid_from", "valid_to", "n_lines", "total_sales")
    )


def _build_total_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_lines", "total_sales")]
