"""Streaming CSV ingestion with exactly-once semantics."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources import deliveries
from tallyhouse.sources.csv_format import CsvLayout
from tallyhouse.streaming import sinks

FILES_PER_CORE = 64


def start_ingest(
    records: DataFrame, layout: CsvLayout, path: str, interval: str | None = None
) -> StreamingQuery:
    """Validate a stream of records and append them to a table.

    Accepted rows and rejected records go to two partitions of the same sink, so each micro-batch
    is parsed once and commits both atomically.
    """
    validated_df = deliveries.validate_records(records, layout)
    return sinks.start_appending(validated_df, path, interval, partition_by=["outcome"])


def start_folder_ingest(
    spark: SparkSession,
    input_dir: str,
    layout: CsvLayout,
    path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Like :func:`start_ingest`, but for CSV files that arrive under ``input_dir``.

    The stream contains only the paths of new files, with a limit per micro-batch. The files are
    then loaded with the batch reader, which can split large files.
    """

    def read_and_validate(new_files: DataFrame) -> DataFrame:
        # Spark treats every path as a glob pattern, so escape the special characters.
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path)
            for file in new_files.collect()
        ]
        return deliveries.read_deliveries(spark, paths, layout)

    files = spark.readStream.load(
        input_dir,
        format="binaryFile",
        schema="path string, modificationTime timestamp, length bigint, content binary",
        recursiveFileLookup=True,
        maxFilesPerTrigger=FILES_PER_CORE * spark.sparkContext.defaultParallelism,
    ).select("path")
    return sinks.start_appending_batches(
        files, read_and_validate, path, interval, partition_by=["outcome"]
    )


def ingested_rows(spark: SparkSession, path: str) -> DataFrame:
    """Return the typed rows ingested so far, each with its ``file_name``."""
    accepted_df = sinks.read_appended(spark, path).filter(
        col("outcome") == deliveries.ACCEPTED
    )
    return accepted_df.drop("record_no", "cause", "record", "outcome")


def rejected_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the raw records rejected so far, with their position and rejection reason."""
    rejected_df = sinks.read_appended(spark, path).filter(
        col("outcome") == deliveries.REJECTED
    )
    return rejected_df.select(*deliveries.REJECT_COLUMNS)
