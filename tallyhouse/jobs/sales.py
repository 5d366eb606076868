"""Jobs that build dimension tables, the sales report and the customer analysis from sales files.

Each job starts by loading the files into the ``raw_lines`` table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.analysis import customers, dimensions, report, sales
from tallyhouse.jobs import loading
from tallyhouse.jobs.steps import Step, run_steps, build_table_step
from tallyhouse.operators import filters, profiling, quality
from tallyhouse.operators.aggregates import union_labelled
from tallyhouse.sources.csv_format import SALES_FILES
from tallyhouse.sources.warehouse import Warehouse

RAW_TABLE = "raw_lines"
DIMENSION_TABLES = {f"dim_{name}": name for name in dimensions.DIMENSIONS}

DIMENSION_STEPS = [
    build_table_step(table, RAW_TABLE, partial(dimensions.dimension, name=name))
    for table, name in DIMENSION_TABLES.items()
]

DIMENSION_SAMPLE_STEPS = [
    build_table_step(f"{table}_sample", table, lambda df: df.limit(5))
    for table in DIMENSION_TABLES
]

REPORT_STEPS = [
    build_table_step("sales_report", RAW_TABLE, report.sales_report),
    build_table_step("line_columns", RAW_TABLE, profiling.column_profile),
    build_table_step("line_sample", RAW_TABLE, lambda lines: lines.limit(10)),
    build_table_step("west_lines", RAW_TABLE, sales.in_region),
    build_table_step("technology_lines", RAW_TABLE, sales.in_category),
    build_table_step("large_lines", RAW_TABLE, sales.large_lines),
    build_table_step(
        "repeated_orders", RAW_TABLE, partial(quality.duplicate_keys, keys=["order_id"])
    ),
]


def _write_customer_analysis(warehouse: Warehouse) -> None:
    lines = warehouse.table(RAW_TABLE)
    dim_customers = warehouse.table("dim_customers")
    warehouse.replace(
        "customer_analysis", customers.compare_customer_rankings(lines, dim_customers)
    )


CUSTOMER_STEPS = [
    Step("customer_analysis", _write_customer_analysis, source="dim_customers"),
    build_table_step(
        "name_ranking",
        RAW_TABLE,
        lambda lines: customers.rank_customers(lines, *customers.NAME_KEYS),
    ),
    build_table_step(
        "lines_above_average",
        RAW_TABLE,
        partial(filters.above_average, measure="sales"),
    ),
    build_table_step("top_lines", RAW_TABLE, customers.top_lines),
    build_table_step("line_sequence", RAW_TABLE, customers.line_sequence),
    build_table_step(
        "top_ranked_names",
        "name_ranking",
        lambda ranks: ranks.filter("sales_rank <= 3"),
    ),
]


def load_step(input_dir: str) -> Step:
    """Build the step that loads the sales files into ``raw_lines``."""
    return loading.build_load_step(RAW_TABLE, input_dir, SALES_FILES)


def load(warehouse: Warehouse, input_dir: str, table: str = RAW_TABLE) -> DataFrame:
    """Load Latin-1 sales files into a typed table, replacing any existing one, and return it."""
    loading.load_files(warehouse, input_dir, table, SALES_FILES)
    return warehouse.table(table)


def rebuild_dimensions(warehouse: Warehouse, input_dir: str) -> DataFrame:
    """Write ``dim_customers``, ``dim_orders`` and ``dim_products``, each with a five-row sample.

    Returns row counts and duplicate key counts for these tables and ``raw_lines``.
    """
    run_steps(
        warehouse, [load_step(input_dir), *DIMENSION_STEPS, *DIMENSION_SAMPLE_STEPS]
    )
    tables = {name: warehouse.table(name) for name in (RAW_TABLE, *DIMENSION_TABLES)}
    summaries = {
        name: quality.key_summary(df, df.columns[0]) for name, df in tables.items()
    }
    return union_labelled(summaries, "table_name")


def sales_report(warehouse: Warehouse, input_dir: str) -> DataFrame:
    """Write ``sales_report`` and its supporting extracts, and return the report."""
    run_steps(warehouse, [load_step(input_dir), *REPORT_STEPS])
    return warehouse.table("sales_report")


def customer_analysis(warehouse: Warehouse, input_dir: str) -> DataFrame:
    """Rebuild the dimension tables, write all customer comparisons and return the final ranking."""
    run_steps(warehouse, [load_step(input_dir), *DIMENSION_STEPS, *CUSTOMER_STEPS])
    return warehouse.table("customer_analysis")
