"""Validation rules and data quality metrics for sales lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, datediff, greatest

from tallyhouse.functions.columns import present
from tallyhouse.functions.dates import as_date

# Required columns, keyed by the name of their missing-value metric.
REQUIRED_COLUMNS = {
    "missing_customer_names": "customer_name",
    "missing_product_names": "product_name",
    "missing_sales": "sales",
}

# A line is late if it is loaded more than this many days after its order date.
LATE_AFTER_DAYS = 7


def build_missing_flags(lines: DataFrame) -> dict[str, Column]:
    """Build a missing-value flag for each required column. Empty strings count as present."""
    return {
        f"missing_{name}": present(lines, name).isNull()
        for name in REQUIRED_COLUMNS.values()
    }


def build_quarantine_flags(lines: DataFrame) -> dict[str, Column]:
    """Build a non-null boolean flag for each reason to quarantine a line."""
    return {
        **build_missing_flags(lines),
        "bad_order_date": as_date(lines, "order_date").isNull(),
    }


def split_by_validity(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid lines, and the invalid lines with flags from :func:`build_quarantine_flags`."""
    flags = build_quarantine_flags(lines)
    flagged = lines.withColumns(flags)
    is_invalid = greatest(*flags)
    return flagged.filter(~is_invalid).drop(*flags), flagged.filter(is_invalid)


def compute_daily_quality_metrics(lines: DataFrame) -> DataFrame:
    """Count rows, missing values, invalid dates and late lines per load date. Supports streaming."""
    load_date = col("loaded_at").cast("date")
    ordered_on = as_date(lines, "order_date")
    return lines.groupBy(load_date.alias("load_date")).agg(
        count("*").alias("n_rows"),
        *(
            count_if(present(lines, name).isNull()).alias(metric)
            for metric, name in REQUIRED_COLUMNS.items()
        ),
        count_if(ordered_on.isNull()).alias("n_bad_dates"),
        count_if(datediff(load_date, ordered_on) > LATE_AFTER_DAYS).alias("n_late"),
    )
