"""Sales line table partitioned by order month and loaded incrementally by delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse import schemas
from tallyhouse.analysis.trends import get_order_month
from tallyhouse.sources.receipts import DeliveryLog

_PARTITION_COLUMNS = ("month", "delivery")


def add_delivery(lines: DataFrame, path: str, delivery: str) -> None:
    """Write the lines of one delivery to their order month partitions.

    Each delivery has its own subpartition within a month, so existing rows are not read or
    rewritten. Already committed deliveries are skipped, and retrying an interrupted one overwrites
    only its own rows. Reusing a delivery name for different data raises an error.
    """
    delivery_log = DeliveryLog(lines.sparkSession, path)
    if delivery_log.holds(delivery, lines):
        return
    (
        lines.withColumns({"month": get_order_month(lines), "delivery": lit(delivery)})
        # Rebalance to avoid small files while still splitting a skewed month across tasks.
        .hint("rebalance", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*_PARTITION_COLUMNS)
        .parquet(path)
    )
    delivery_log.confirm(delivery, lines)


def read(
    spark: SparkSession, path: str, schema: StructType = schemas.STORED_LINE
) -> DataFrame:
    """Read the lines with ``month`` and ``delivery``; filtering on either prunes partitions."""
    partition_fields = [StructField(name, StringType()) for name in _PARTITION_COLUMNS]
    return spark.read.schema(StructType([*schema, *partition_fields])).parquet(path)
