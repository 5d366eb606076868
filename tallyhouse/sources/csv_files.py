"""Read arbitrary CSV files into a DataFrame and export DataFrames as CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    format_string,
    inline,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.columns import column
from tallyhouse.functions.numbers import parse_as
from tallyhouse.operators.cleaning import nan_to_null
from tallyhouse.sources import deliveries
from tallyhouse.sources.csv_format import DIALECT, MISSING_TOKENS, CsvLayout, charset
from tallyhouse.sources.filesystem import Folder, check_safe_to_overwrite

# Cap the file size, since Spark reads each multiline CSV file in a single task.
MAX_RECORDS_PER_FILE = 100_000

_SUCCESS_MARKER = "_export_finished"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    encoding: str = "utf-8",
    missing: Sequence[str] = MISSING_TOKENS,
    drop_malformed: bool = False,
) -> DataFrame:
    """Read CSV files that share the same header. Large files are split across tasks.

    The header must match the columns of ``schema``. If no schema is given, snake_case names are
    derived from the header and types are inferred in an extra pass over the data. Blank lines are
    skipped. The read fails on a value that cannot be cast to its declared type and, unless
    ``drop_malformed`` is set, on a record with the wrong number of fields. Use
    :mod:`tallyhouse.sources.deliveries` to retain rejected records.
    """
    schema = schema or deliveries.infer_layout(spark, path, encoding, missing).schema
    layout = CsvLayout(schema, encoding, missing)
    records_df = deliveries.read_raw_records(spark, path, layout)
    numbered_layout = layout.with_numbered_fields()
    fields_df = deliveries.split_fields(
        records_df.filter(col("record") != ""), numbered_layout
    )
    raw_cols = map(col, numbered_layout.schema.names)

    error_msg = format_string("Record %d of %s is malformed", "record_no", "file_name")
    row = when(
        col("has_all_fields"), array(struct(*map(_cast_or_raise, raw_cols, schema)))
    )
    return fields_df.select(
        inline(row if drop_malformed else row.otherwise(raise_error(error_msg)))
    )


def _cast_or_raise(text: Column, field: StructField) -> Column:
    value = parse_as(text, field.dataType)
    error_msg = concat(
        lit(f"{field.name} is not {field.dataType.simpleString()}: "), text
    )
    return coalesce(value, when(text.isNotNull(), raise_error(error_msg))).alias(
        field.name
    )


def write_csv(df: DataFrame, path: str, *, encoding: str = "utf-8") -> None:
    """Export a DataFrame as a directory of CSV files with headers, overwriting a previous export.

    Nulls, NaNs and empty strings become empty fields; all other strings are written untrimmed.
    """
    check_safe_to_overwrite(df, path)
    output_df, empty_value = nan_to_null(df), ""
    if len(df.columns) == 1:
        # With a single column, an unquoted empty field would be a blank line, which readers skip.
        output_df = output_df.select(column(df.columns[0]).cast("string")).fillna("")
        empty_value = '""'
    observation = Observation()
    output_df.observe(observation, count("*").alias("n_rows")).write.mode(
        "overwrite"
    ).options(
        **DIALECT,
        header=True,
        encoding=charset(encoding),
        emptyValue=empty_value,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=MAX_RECORDS_PER_FILE,
    ).csv(
        path
    )
    Folder(df.sparkSession, path).create_text(
        _SUCCESS_MARKER, str(observation.get["n_rows"])
    )


def is_exported(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a completed :func:`write_csv` export."""
    return Folder(spark, path).exists(_SUCCESS_MARKER)


def exported_row_count(spark: SparkSession, path: str) -> int:
    """Return the row count of a completed export, as recorded at write time."""
    return int(Folder(spark, path).read_text(_SUCCESS_MARKER))


def read_export(
    spark: SparkSession, path: str, schema: StructType, *, encoding: str = "utf-8"
) -> DataFrame:
    """Read a :func:`write_csv` export. Only empty fields become null; ``NA`` stays a string."""
    if not is_exported(spark, path):
        raise LookupError(f"There is no finished export in {path}")
    reader = spark.read.options(**DIALECT, header=True, encoding=charset(encoding))
    return reader.csv(path, schema, multiLine=True, mode="FAILFAST")
