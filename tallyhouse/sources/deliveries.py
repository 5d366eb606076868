"""Validate delivered CSV records against their layout and mark each as accepted or rejected."""

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    decode,
    format_string,
    from_csv,
    inline,
    lit,
    lower,
    raise_error,
    regexp_replace,
    replace,
    struct,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tallyhouse.functions.columns import column, snake_case
from tallyhouse.functions.numbers import parse_as
from tallyhouse.operators.profiling import infer_types
from tallyhouse.sources.archive import origin_of
from tallyhouse.sources.csv_format import (
    DIALECT,
    FIELD,
    MISSING_TOKENS,
    CsvLayout,
    charset,
    null_if_missing,
)
from tallyhouse.sources.csv_records import read_records

ACCEPTED, REJECTED = "accepted", "rejected"

# Rejection causes: an empty record, the wrong number of fields, or an unparseable number.
EMPTY, BAD_SHAPE, BAD_NUMBER = CAUSES = ("empty", "bad_shape", "bad_number")

POSITION_COLUMNS = ["file_name", "record_no"]
REJECT_COLUMNS = [*POSITION_COLUMNS, "cause", "record"]

# Matches a record that is empty or has an unclosed quote; from_csv flags neither as malformed.
_INCOMPLETE_RECORD_PATTERN = rf'\A(?:(?:{FIELD},)*+"[^"]*+(?:""[^"]*+)*+)?\z'

# from_csv treats U+FFFF as a line terminator, which also corrupts the next record. During parsing
# it is replaced with a placeholder of Unicode noncharacters, which are reserved for internal use.
_RESERVED_CHAR = "\uffff"
_PLACEHOLDER = "\ufdd0\ufdef\ufdd1"


def read_deliveries(
    spark: SparkSession, path: str | list[str], layout: CsvLayout
) -> DataFrame:
    """Read all files under ``path`` and apply :func:`validate_records`."""
    return validate_records(read_raw_records(spark, path, layout), layout)


def read_raw_records(
    spark: SparkSession, path: str | list[str], layout: CsvLayout
) -> DataFrame:
    """Read raw records and verify headers. Restored records keep their source file and position."""
    records_df = read_records(
        spark, path, layout.encoding, len(layout.schema), origin_of
    )
    return verify_headers(records_df, layout)


def infer_layout(
    spark: SparkSession,
    path: str,
    encoding: str = "utf-8",
    missing: Sequence[str] = MISSING_TOKENS,
) -> CsvLayout:
    """Infer snake_case column names from the header and types from all complete records."""
    first_line_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).limit(
        1
    )
    header = first_line_df.select(
        decode(col("value").cast("binary"), charset(encoding))
    ).first()
    if header is None:
        raise ValueError(f"There is no header in {path} to take the columns from")
    names = [snake_case(name) for name in next(csv.reader(header))]
    string_schema = StructType([StructField(name, StringType()) for name in names])
    string_layout = CsvLayout(string_schema, encoding, missing)

    numbered_layout = string_layout.with_numbered_fields()
    fields_df = split_fields(
        read_raw_records(spark, path, string_layout), numbered_layout
    )
    type_rows = infer_types(
        fields_df.filter("has_all_fields").select(*numbered_layout.schema.names)
    ).collect()
    types = (DataType.fromDDL(row.inferred_type) for row in type_rows)
    return CsvLayout(
        StructType(list(map(StructField, names, types))), encoding, missing
    )


def read_accepted(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Return only the typed columns of the records that :func:`read_deliveries` accepts."""
    row = array(struct(*map(column, layout.schema.names)))
    # Avoid a filter here: predicate pushdown would evaluate each validation check twice.
    accepted_row = inline(when(col("cause").isNull(), row))
    return read_deliveries(spark, path, layout).select(accepted_row)


def verify_headers(records_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Fail the query if a file's header does not match the layout's column names and order.

    Fields are read by position, so such a file would load into the wrong columns. Case, quotes
    and separators within a name are ignored.
    """
    expected_header = ",".join(
        snake_case(name).replace("_", "") for name in layout.schema.names
    )
    actual_header = regexp_replace(lower("record"), r"[^\p{L}\p{N},]", "")
    error_msg = format_string("Unexpected header in %s: %s", "file_name", "record")
    is_valid = (col("record_no") > 0) | (actual_header == expected_header)
    return records_df.withColumn(
        "record_no", when(is_valid, col("record_no")).otherwise(raise_error(error_msg))
    )


def split_fields(records_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Drop headers, then add ``has_all_fields`` and a string column per field (null if missing)."""
    positional_names = [f"_{i}" for i in range(len(layout.schema))]
    text, fields = col("record"), [col(name) for name in positional_names]
    body_df = records_df.filter(col("record_no") > 0)
    if charset(layout.encoding) == "UTF-8":
        body_df = body_df.withColumn("_has_reserved", text.rlike(_RESERVED_CHAR))
        text = _replace_if_reserved(text, _RESERVED_CHAR, _PLACEHOLDER)
        fields = [
            _replace_if_reserved(field, _PLACEHOLDER, _RESERVED_CHAR)
            for field in fields
        ]

    schema = ", ".join(f"{name} string" for name in (*positional_names, "_malformed"))
    parsed = from_csv(
        text, schema, {**DIALECT, "columnNameOfCorruptRecord": "_malformed"}
    )
    is_complete = ~col("record").rlike(_INCOMPLETE_RECORD_PATTERN)
    # The inline generator blocks predicate pushdown, so later filters do not re-parse the record.
    return body_df.select("*", inline(array(parsed))).select(
        *POSITION_COLUMNS,
        "record",
        (col("_malformed").isNull() & is_complete).alias("has_all_fields"),
        *(
            null_if_missing(field, layout.missing).alias(name)
            for field, name in zip(fields, layout.schema.names)
        ),
    )


def _replace_if_reserved(text: Column, old: str, new: str) -> Column:
    return when(col("_has_reserved"), replace(text, lit(old), lit(new))).otherwise(text)


def validate_records(records_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return one row per non-header record, with its position, typed fields and ``outcome``.

    A rejected record also has the first matching ``cause`` and its raw text in ``record``; its
    fields are parsed on a best-effort basis. Supports both batch and streaming DataFrames.
    """
    typed_cols = {
        field.name: parse_as(column(field.name), field.dataType)
        for field in layout.schema
        if not isinstance(field.dataType, StringType)
    }
    cause = when(col("record") == "", EMPTY).when(~col("has_all_fields"), BAD_SHAPE)
    for name in typed_cols:
        cause = cause.when(
            column(name).isNotNull() & column(f"_{name}").isNull(), BAD_NUMBER
        )
    is_rejected = col("cause").isNotNull()
    return (
        split_fields(records_df, layout)
        .withColumns({f"_{name}": value for name, value in typed_cols.items()})
        .withColumn("cause", cause)
        .select(
            *POSITION_COLUMNS,
            "cause",
            when(is_rejected, col("record")).alias("record"),
            *(
                column(f"_{n}").alias(n) if n in typed_cols else column(n)
                for n in layout.schema.names
            ),
            when(is_rejected, REJECTED).otherwise(ACCEPTED).alias("outcome"),
        )
    )
