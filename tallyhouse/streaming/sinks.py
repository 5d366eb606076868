"""Streaming sinks that append to a table or upsert into it by key.

Each stream has its own folder with ``table`` and ``checkpoint`` subfolders. ``interval`` is a
trigger interval such as ``"1 minute"``; without it, a stream processes available data and stops.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.session import defaulting_to, fixed_partitions
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.mergeable import MergeableTable, hash_buckets

# Without a watermark, state never expires and may outgrow the heap, so keep it in RocksDB.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SCHEMA_FILE = "schema.ddl"


def start_appending(
    df: DataFrame,
    path: str,
    interval: str | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append each row exactly once to a Parquet table."""
    writer = df.writeStream.format("parquet").option(
        "path", _initialize_table(df, path)
    )
    return _start(df.sparkSession, writer.partitionBy(*partition_by), path, interval)


def start_appending_batches(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    path: str,
    interval: str | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Like :func:`start_appending`, but apply a batch-only ``transform`` to each micro-batch.

    Each micro-batch overwrites its own folder, so retries are idempotent.
    """
    spark = stream.sparkSession
    table_path = _initialize_table(
        transform(spark.createDataFrame([], stream.schema)), path
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        writer = transform(batch_df).write.mode("overwrite").partitionBy(*partition_by)
        writer.parquet(posixpath.join(table_path, f"batch={batch_id}"))

    return _start(spark, stream.writeStream.foreachBatch(write_batch), path, interval)


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows that an append sink has written so far."""
    folder = Folder(spark, path)
    schema = StructType.fromDDL(folder.read_text(_SCHEMA_FILE))
    return (
        spark.read.schema(schema).parquet(folder.path("table")).to(schema.toNullable())
    )


def start_upserting(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    path: str,
    n_buckets: int,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregation after each micro-batch.

    The values are running totals rather than increments, so retries are idempotent.
    """
    spark = aggregated_df.sparkSession
    table = MergeableTable(spark, posixpath.join(path, "table"))
    if not table.exists():
        table.create_empty(aggregated_df.schema, hash_buckets(keys, n_buckets))

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # The table uses the caller's session. The micro-batch session has AQE disabled, so it
        # would not rebalance rows by bucket, and every task would write a file to every bucket.
        table.merge(batch_df, keys)

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return _start(spark, writer, path, interval)


def read_upserted(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`start_upserting` as of its last committed micro-batch."""
    return MergeableTable(spark, posixpath.join(path, "table")).read()


def _initialize_table(df: DataFrame, path: str) -> str:
    """Return the table path, creating its folder and schema file so it is readable when empty."""
    folder = Folder(df.sparkSession, path)
    if not folder.exists(_SCHEMA_FILE):
        folder.make("table")
        folder.create_text(_SCHEMA_FILE, df.schema.toDDL())
    return folder.path("table")


def _start(
    spark: SparkSession, writer: DataStreamWriter, path: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_path = posixpath.join(path, "checkpoint")
    writer = writer.trigger(**trigger).option("checkpointLocation", checkpoint_path)
    partition_conf = {"spark.sql.shuffle.partitions": str(fixed_partitions(spark))}
    with defaulting_to(spark, {**_ROCKSDB_STATE_SETTINGS, **partition_conf}):
        return writer.start()
