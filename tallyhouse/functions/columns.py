"""Expressions that depend on a column's name or type."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnan, lit, nullif, pmod, when
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

MAX_DECIMAL_PRECISION = 38


def column(name: str) -> Column:
    """Return a column reference, quoting the name so it can contain dots or spaces."""
    escaped = name.replace("`", "``")
    return col(f"`{escaped}`")


def snake_case(header: str) -> str:
    """A header as a column name: ``Sub-Category`` gives ``sub_category``."""
    return re.sub(r"\W+", "_", header.lower()).strip("_")


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def is_floating(df: DataFrame, name: str) -> bool:
    """Return whether the column has a floating-point type and can therefore contain NaN."""
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def present(df: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null.

    Spark sorts NaN above every number and propagates it through sums, so this library treats it
    as a missing value.
    """
    value = column(name)
    return when(~isnan(value), value) if is_floating(df, name) else value


def prepare_for_sum(df: DataFrame, name: str) -> Column:
    """Replace NaN with null and widen decimals to maximum precision before summing."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, DecimalType):
        return column(name).cast(DecimalType(MAX_DECIMAL_PRECISION, data_type.scale))
    return present(df, name)


def total(df: DataFrame, name: str) -> Column:
    """Return a sum aggregate that is exact for decimals and null if there are no values."""
    return F.sum(prepare_for_sum(df, name))


def mean_threshold(df: DataFrame, name: str) -> Column:
    """Return an aggregate threshold that a value exceeds only if it is above the unrounded mean.

    Spark rounds decimal averages, so the result can equal a value that is above the true mean.
    Rounding *down* to the column's scale keeps every comparison correct. The threshold also
    preserves the column's type, so a filter on it can still be pushed down to the file scan.
    """
    data_type = df.schema[name].dataType
    if not isinstance(data_type, DecimalType):
        return avg(present(df, name))
    value_sum = total(df, name)
    count = nullif(F.count(column(name)), lit(0))
    scale_unit = lit(f"1e-{data_type.scale}").cast(
        DecimalType(data_type.scale + 1, data_type.scale)
    )
    return ((value_sum - pmod(value_sum, count * scale_unit)) / count).cast(data_type)
