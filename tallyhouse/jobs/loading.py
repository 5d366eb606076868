"""Load a directory of CSV files into a warehouse table."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import StructType

from tallyhouse.jobs.steps import Step
from tallyhouse.sources import deliveries
from tallyhouse.sources.csv_format import CsvLayout
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_RECORD_SCHEMA = (
    "file_name string, record_no bigint, cause string, record string, outcome string"
)


@dataclass(frozen=True)
class LoadCounts:
    """Record counts by load outcome. They sum to the total record count, excluding headers."""

    accepted: int
    empty: int
    malformed: int


def load_files(
    warehouse: Warehouse, input_dir: str, table: str, layout: CsvLayout
) -> LoadCounts:
    """Load the accepted records from all files into ``table``, replacing any existing table.

    The files are parsed once. A single write puts accepted and rejected records in separate
    partitions of the table directory. The accepted partition is published as the table after its
    row count has been verified.
    """
    observation = Observation()
    validated = deliveries.read_deliveries(warehouse.spark, input_dir, layout).observe(
        observation,
        count_if(col("cause").isNull()).alias("accepted"),
        count_if(col("cause") == deliveries.EMPTY).alias("empty"),
        count_if(col("cause") != deliveries.EMPTY).alias("malformed"),
    )
    warehouse.write_files(table, validated, partition_by=["outcome"])

    counts = LoadCounts(**observation.get)
    n_stored = read_rows_with_positions(warehouse, table, layout).count()
    if n_stored != counts.accepted:
        raise RuntimeError(
            f"{table}: accepted {counts.accepted} records but stored {n_stored}"
        )
    warehouse.publish(table, layout.schema, subfolder=f"outcome={deliveries.ACCEPTED}")
    log.info("Loaded %s from %s: %s", table, input_dir, counts)
    return counts


def build_load_step(table: str, input_dir: str, layout: CsvLayout) -> Step:
    """Wrap :func:`load_files` as the first step of a job."""
    load_fn = partial(load_files, input_dir=input_dir, table=table, layout=layout)
    return Step(table, load_fn, input_dir=input_dir)


def read_rows_with_positions(
    warehouse: Warehouse, table: str, layout: CsvLayout
) -> DataFrame:
    """Read a loaded table with each row's source file name and record number."""
    accepted = _read_records_by_outcome(
        warehouse, table, layout.schema, deliveries.ACCEPTED
    )
    return accepted.drop("cause", "record", "outcome")


def rejected_records(warehouse: Warehouse, table: str) -> DataFrame:
    """Read the raw records rejected by the last load of ``table``, with position and cause."""
    rejected = _read_records_by_outcome(
        warehouse, table, StructType(), deliveries.REJECTED
    )
    return rejected.select(*deliveries.REJECT_COLUMNS)


def _read_records_by_outcome(
    warehouse: Warehouse, table: str, data_schema: StructType, outcome: str
) -> DataFrame:
    schema = StructType([*StructType.fromDDL(_RECORD_SCHEMA), *data_schema])
    records = warehouse.spark.read.schema(schema).parquet(warehouse.path(table))
    return records.filter(col("outcome") == outcome)
