"""Readers for the retailer's tables, stored in one directory as ``<name>.parquet``."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas

_RECORD_POSITION = "record_id bigint, file_name string, record_no bigint"

TABLE_SCHEMAS = {
    "order_lines": schemas.STORED_LINE,
    "line_corrections": schemas.LINE_CORRECTION,
    "listings": schemas.LISTING,
    "shop_orders": schemas.SHOP_ORDER,
    "order_line_csv": f"{_RECORD_POSITION}, record_bytes binary",
    "listing_csv": f"{_RECORD_POSITION}, record_text string",
}

# Approximate input size per core for each micro-batch when processing a backlog.
STREAM_BYTES_PER_CORE = 256 * 1024**2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    path = posixpath.join(data_dir, f"{name}.parquet")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` as a stream of its existing and newly arriving files."""
    # The file stream source treats a plain path as a directory; a glob also matches a single file.
    path_glob = posixpath.join(data_dir, f"{{{name}.parquet}}")
    batch_bytes = STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path_glob)


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order lines table, with one row per line item."""
    return read_table(spark, data_dir, "order_lines")


def line_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corrections table, with one row per change to an order line."""
    return read_table(spark, data_dir, "line_corrections")


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed but uncleaned product listings, with one row per observation."""
    return read_table(spark, data_dir, "listings")


def shop_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the web shop orders, with one row per order and contact details as entered."""
    return read_table(spark, data_dir, "shop_orders")
