"""Resumable pipeline that runs cleaning, loading, the sales report and the customer analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tallyhouse.jobs import listings, sales
from tallyhouse.jobs.steps import run_steps
from tallyhouse.operators.aggregates import union_labelled
from tallyhouse.sources.csv_files import is_exported
from tallyhouse.sources.warehouse import Warehouse

MAIN_TABLES = [
    sales.RAW_TABLE,
    *sales.DIMENSION_TABLES,
    "sales_report",
    "customer_analysis",
]


def run_all(
    warehouse: Warehouse,
    listings_dir: str,
    sales_dir: str,
    stop_after: str | None = None,
) -> None:
    """Refresh all outputs from the two input directories.

    Outputs that a previous run completed from the same input files are skipped; all others are
    built. ``stop_after`` names the last output to process.
    """
    steps = [
        *listings.build_cleaning_steps(listings_dir),
        sales.load_step(sales_dir),
        *sales.DIMENSION_STEPS,
        *sales.REPORT_STEPS,
        *sales.CUSTOMER_STEPS,
        *sales.DIMENSION_SAMPLE_STEPS,
    ]
    if stop_after is not None:
        outputs = [step.output for step in steps]
        if stop_after not in outputs:
            raise ValueError(f"stop_after must be one of {', '.join(outputs)}")
        steps = steps[: outputs.index(stop_after) + 1]
    run_steps(warehouse, steps, resume=True)


def count_output_rows(warehouse: Warehouse) -> DataFrame:
    """Read back each completed main output of :func:`run_all` and return its row count."""
    outputs = {
        name: warehouse.table(name) for name in MAIN_TABLES if warehouse.has_table(name)
    }
    if is_exported(warehouse.spark, warehouse.path(listings.EXPORT_DIR)):
        outputs = {listings.EXPORT_DIR: listings.read_cleaned(warehouse), **outputs}
    if not outputs:
        return warehouse.spark.createDataFrame([], "output_name string, n_rows bigint")
    row_counts = {
        name: df.agg(count("*").alias("n_rows")) for name, df in outputs.items()
    }
    return union_labelled(row_counts, "output_name")
