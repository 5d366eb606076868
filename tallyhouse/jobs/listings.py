"""Jobs that profile raw product listing files and export cleaned listings as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tallyhouse import schemas
from tallyhouse.analysis import listings
from tallyhouse.jobs import loading
from tallyhouse.jobs.steps import Step, run_steps, build_table_step
from tallyhouse.operators import cleaning, profiling, quality
from tallyhouse.operators.cleaning import FillValues
from tallyhouse.sources import csv_files
from tallyhouse.sources.csv_format import LISTING_FILES
from tallyhouse.sources.deliveries import POSITION_COLUMNS
from tallyhouse.sources.warehouse import Warehouse

RAW_TABLE = "raw_listings"
FILL_VALUES_TABLE = "listing_fill_values"
EXPORT_DIR = "cleaned_listings"
ROW_COUNTS_TABLE = "listing_row_counts"


def explore(warehouse: Warehouse, input_dir: str) -> DataFrame:
    """Load listing files and return ``listing_summary``, a profile of every column.

    Also writes ``listing_shape`` and ``listing_preview``, which contains the first and last five
    rows in file order.
    """
    steps = [
        loading.build_load_step(RAW_TABLE, input_dir, LISTING_FILES),
        build_table_step("listing_summary", RAW_TABLE, profiling.describe),
        build_table_step("listing_shape", RAW_TABLE, profiling.shape),
        Step("listing_preview", _write_preview, source=RAW_TABLE),
    ]
    run_steps(warehouse, steps)
    return warehouse.table("listing_summary")


def clean(warehouse: Warehouse, input_dir: str) -> DataFrame:
    """Clean listing files, export them as CSV to ``cleaned_listings`` and read the export back.

    Also writes ``listing_fill_values``, ``listing_gaps`` (missing values before and after
    imputation) and ``listing_row_counts`` (row counts before and after deduplication).
    """
    run_steps(warehouse, build_cleaning_steps(input_dir))
    return read_cleaned(warehouse)


def build_cleaning_steps(input_dir: str) -> list[Step]:
    """Build the pipeline steps for :func:`clean`."""
    return [
        loading.build_load_step(RAW_TABLE, input_dir, LISTING_FILES),
        build_table_step(FILL_VALUES_TABLE, RAW_TABLE, fill_value_table),
        Step(EXPORT_DIR, _export_cleaned_listings, source=FILL_VALUES_TABLE),
        Step("listing_gaps", _write_missing_value_stats, source=RAW_TABLE),
        Step(ROW_COUNTS_TABLE, _write_row_counts, source=EXPORT_DIR),
    ]


def read_cleaned(warehouse: Warehouse) -> DataFrame:
    """Read the cleaned listings from the CSV export."""
    return csv_files.read_export(
        warehouse.spark, warehouse.path(EXPORT_DIR), schemas.CLEANED_LISTING
    )


def fill_value_table(raw: DataFrame) -> DataFrame:
    """Return the listings' fill values as a single-row DataFrame that can be saved as a table."""
    fill_values = listings.compute_fill_values(raw)
    null_columns = [
        lit(None).cast(raw.schema[name].dataType).alias(name) for name in fill_values
    ]
    return cleaning.fill_missing(
        raw.sparkSession.range(1, numPartitions=1).select(*null_columns), fill_values
    )


def read_fill_values(warehouse: Warehouse) -> FillValues:
    """Read the saved output of :func:`fill_value_table` as a dictionary."""
    return warehouse.table(FILL_VALUES_TABLE).first().asDict()


def _write_preview(warehouse: Warehouse) -> None:
    df = loading.read_rows_with_positions(warehouse, RAW_TABLE, LISTING_FILES)
    warehouse.replace("listing_preview", profiling.head_and_tail(df, POSITION_COLUMNS))


def _export_cleaned_listings(warehouse: Warehouse) -> None:
    cleaned = listings.clean(warehouse.table(RAW_TABLE), read_fill_values(warehouse))
    csv_files.write_csv(cleaned, warehouse.path(EXPORT_DIR))


def _write_missing_value_stats(warehouse: Warehouse) -> None:
    missing_stats = quality.missing_before_and_after(
        warehouse.table(RAW_TABLE), listings.ID_COLUMNS
    )
    warehouse.replace("listing_gaps", missing_stats)


def _write_row_counts(warehouse: Warehouse) -> None:
    raw_count = warehouse.table(RAW_TABLE).agg(count("*").alias("rows_before"))
    cleaned_count = lit(
        csv_files.exported_row_count(warehouse.spark, warehouse.path(EXPORT_DIR))
    ).cast("long")
    warehouse.replace(
        ROW_COUNTS_TABLE, raw_count.withColumn("rows_after", cleaned_count)
    )
