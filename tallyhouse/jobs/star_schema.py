"""Incrementally loaded star schema with a sales fact table and three dimension tables.

Each dimension has one row per distinct combination of its columns, including nulls, so joining it
to the facts never drops or duplicates a line. Surrogate keys never change once assigned.

Each delivery adds a directory to each table. Only directories of committed deliveries are read, so
an interrupted delivery is safe to retry. Concurrent writers are not supported.
"""

import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse import schemas
from tallyhouse.analysis.dimensions import DIMENSIONS, dimension
from tallyhouse.operators.skew import Lookup, null_safe_join, sample_keys, upsample_keys
from tallyhouse.session import fixed_partitions
from tallyhouse.sources.receipts import DeliveryLog, row_hash_sum
from tallyhouse.sources.scratch import checkpoint

FACTS = "facts"
KEYS = {"customers": "customer_key", "orders": "order_key", "products": "product_key"}

_MEASURES = ["line_id", "sales", "quantity", "loaded_at"]


def add_delivery(lines: DataFrame, path: str, delivery: str) -> None:
    """Write facts and new dimension rows for ``lines``, skipping already committed deliveries."""
    spark = lines.sparkSession
    delivery_log = DeliveryLog(lines.sparkSession, path)
    if delivery_log.holds(delivery, lines):
        return

    lookups = {}
    delivery_dir = f"{delivery}-{uuid.uuid4().hex}"
    for name, key in KEYS.items():
        existing = read(spark, path, name)
        columns = DIMENSIONS[name]
        max_key = existing.agg(zeroifnull(F.max(key))).first()[0]
        joined = null_safe_join(dimension(lines, name), existing, columns, "left")
        new_key = max_key + _generate_unique_id(
            col(key).isNull(), columns, fixed_partitions(spark)
        )
        dimension_df = checkpoint(joined.withColumn(key, coalesce(key, new_key)))
        dimension_df.filter(col(key) > max_key).write.parquet(
            posixpath.join(path, name, delivery_dir)
        )
        lookups[name] = _build_key_lookup(dimension_df, name)

    hashes = {f"{name}_hash": _hash(DIMENSIONS[name]) for name in KEYS}
    join_key_names = sorted(
        {column for lookup in lookups.values() for column in lookup.keys}
    )
    join_keys = [hashes.get(name, col(name)).alias(name) for name in join_key_names]
    sample, (fingerprint,) = sample_keys(lines, join_keys, row_hash_sum(lines))
    facts = _join_dimensions(lines.select(*_MEASURES, *join_keys), sample, **lookups)
    facts.select(*_MEASURES, *KEYS.values()).write.parquet(
        posixpath.join(path, FACTS, delivery_dir)
    )
    delivery_log.confirm(delivery, lines, delivery_dir, fingerprint)


def read(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the ``facts``, ``customers``, ``orders`` or ``products`` table."""
    keys = KEYS.values() if name == FACTS else [KEYS[name]]
    columns = _MEASURES if name == FACTS else DIMENSIONS[name]
    key_fields = [StructField(key, LongType()) for key in keys]
    reader = spark.read.schema(
        StructType([*key_fields, *(schemas.STORED_LINE[c] for c in columns)])
    )
    delivery_dirs = DeliveryLog(spark, path).folders()
    return reader.parquet(
        *(posixpath.join(path, name, directory) for directory in delivery_dirs)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the facts denormalized with the attributes and keys of all three dimensions."""
    dimensions = {name: read(spark, path, name) for name in KEYS}
    # Drop the customer id from orders, since the customer dimension also provides it.
    dimensions["orders"] = dimensions["orders"].drop(*DIMENSIONS["customers"])
    lookups = {name: Lookup(dimensions[name], [key]) for name, key in KEYS.items()}
    facts, sample = read(spark, path, FACTS), None
    if not all(lookup.broadcasts() for lookup in lookups.values()):
        sample, _ = sample_keys(facts, list(KEYS.values()))
    lines = _join_dimensions(facts, sample, **lookups)
    return lines.select(*schemas.STORED_LINE.names, *KEYS.values())


def _join_dimensions(
    facts: DataFrame,
    sample: DataFrame | None,
    orders: Lookup,
    customers: Lookup,
    products: Lookup,
) -> DataFrame:
    """Join facts to all three dimensions, avoiding a shuffle by product for hot product keys.

    All shuffle joins share one ``sample`` for hot key detection. It affects only how work is
    distributed, not the result.
    """
    upsampled_keys = None if sample is None else upsample_keys(sample)

    def join_orders_and_customers(lines: DataFrame) -> DataFrame:
        return customers.join(
            orders.join(lines, keys_like=upsampled_keys), keys_like=upsampled_keys
        )

    return products.join_after(facts, join_orders_and_customers, sample)


def _build_key_lookup(dimension_df: DataFrame, name: str) -> Lookup:
    """Build a surrogate key lookup by attribute hash, to avoid shuffling the facts' string columns.

    ``dimension_df`` contains every attribute combination in the delivery, so the join is exact when
    the hashes are unique. On a hash collision, the lookup falls back to the attribute columns.
    """
    hash_name = f"{name}_hash"
    hashed = dimension_df.select(_hash(DIMENSIONS[name]).alias(hash_name), KEYS[name])
    if hashed.groupBy(hash_name).count().filter(col("count") > 1).isEmpty():
        return Lookup(hashed, [hash_name])
    return Lookup(dimension_df, DIMENSIONS[name])


def _hash(columns: Sequence[str]) -> Column:
    """Hash the column values along with their null flags, since Spark's hash skips nulls."""
    return xxhash64(*columns, *map(isnull, columns))


def _generate_unique_id(
    needs_id: Column, columns: Sequence[str], n_partitions: int
) -> Column:
    """Generate a small, unique positive id for each row where ``needs_id`` is true.

    Rows are numbered in parallel within hash buckets, and the buckets' sequences are interleaved.
    """
    n_buckets = 8 * n_partitions
    bucket = pmod(xxhash64(*columns), n_buckets)
    row_number = count_if(needs_id).over(Window.partitionBy(bucket).orderBy(*columns))
    return (row_number - 1) * n_buckets + bucket + 1
