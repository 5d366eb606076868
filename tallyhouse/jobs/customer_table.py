"""Customer table with exactly one current row per customer id, to prevent join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from tallyhouse.analysis.dimensions import DIMENSIONS
from tallyhouse.session import fixed_partitions
from tallyhouse.sources.mergeable import MergeableTable, hash_buckets

_KEY, *_ATTRIBUTES = DIMENSIONS["customers"]


def create(
    table: MergeableTable, line_schema: StructType, n_buckets: int | None = None
) -> None:
    """Create an empty table, with one bucket per shuffle partition by default."""
    schema = _get_latest_records(
        _extract_customer_records(table.spark.createDataFrame([], line_schema))
    ).schema
    table.create_empty(
        schema, hash_buckets([_KEY], n_buckets or fixed_partitions(table.spark))
    )


def upsert_customers(table: MergeableTable, lines: DataFrame) -> None:
    """Upsert customers from a batch of sales lines.

    Attributes come from each customer's latest line, ordered by load time and then line id.
    The upsert is idempotent and independent of batch order.
    """
    table.merge(
        _get_latest_records(_extract_customer_records(lines)),
        [_KEY],
        resolve=_get_latest_records,
    )


def read(table: MergeableTable) -> DataFrame:
    """Return the current customers with their first and last load timestamps."""
    return table.read(_get_latest_records).select(
        _KEY, *_ATTRIBUTES, "first_loaded_at", "last_loaded_at"
    )


def _extract_customer_records(lines: DataFrame) -> DataFrame:
    return lines.filter(col(_KEY).isNotNull()).select(
        _KEY,
        *_ATTRIBUTES,
        col("loaded_at").alias("first_loaded_at"),
        col("loaded_at").alias("last_loaded_at"),
        col("line_id").alias("last_line_id"),
    )


def _get_latest_records(sightings: DataFrame) -> DataFrame:
    latest = F.max(struct("last_loaded_at", "last_line_id", *_ATTRIBUTES))
    return (
        sightings.groupBy(_KEY)
        .agg(F.min("first_loaded_at").alias("first_loaded_at"), latest.alias("latest"))
        .select(_KEY, "first_loaded_at", "latest.*")
    )
