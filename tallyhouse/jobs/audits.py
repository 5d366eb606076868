"""Jobs that validate incoming data and quarantine rejected records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from tallyhouse.analysis import validation
from tallyhouse.functions.columns import total
from tallyhouse.operators.aggregates import union_all
from tallyhouse.sources import deliveries
from tallyhouse.sources.csv_format import SALES_FILES
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.warehouse import Warehouse


def audit_sales_records(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Return per-file counts of received, rejected (by cause) and loaded records, and loaded sales.

    Rejected records are written unchanged to ``rejected_records``.
    """
    validated = deliveries.validate_records(records, SALES_FILES)
    cause = col("cause")
    # Keep one row per rejected record, but aggregate loaded records into one row per file.
    rejected_record_no = when(cause.isNotNull(), col("record_no")).alias("record_no")
    validation_results = checkpoint(
        validated.groupBy("file_name", rejected_record_no, cause, "record").agg(
            count("*").alias("n"), total(validated, "sales").alias("sales")
        )
    )
    rejected = validation_results.filter(cause.isNotNull()).select(
        *deliveries.REJECT_COLUMNS
    )
    warehouse.replace("rejected_records", rejected)

    def count_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("n"))))

    # Include header-only files in the result.
    file_names = records.filter(col("record_no") <= 0).select("file_name")
    return (
        union_all(validation_results, file_names)
        .groupBy("file_name")
        .agg(
            count_where(lit(True)).alias("n_records"),
            *(
                count_where(cause == name).alias(f"n_{name}")
                for name in deliveries.CAUSES
            ),
            count_where(cause.isNull()).alias("n_loaded"),
            F.sum(when(cause.isNull(), col("sales"))).alias("loaded_sales"),
        )
    )


def validate_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Split lines into the ``valid_lines`` and ``quarantined_lines`` tables; return the latter."""
    valid, quarantined = validation.split_by_validity(lines)
    warehouse.replace("valid_lines", valid)
    return warehouse.replace("quarantined_lines", quarantined)
