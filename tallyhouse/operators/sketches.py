"""Approximate aggregations using mergeable sketches, for when exact results are too expensive.

Each aggregation scans the table once and shuffles only fixed-size sketches.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType, IntegralType

from tallyhouse.functions.columns import column, present, text_columns

# A KLL quantile sketch of this size has a rank error below 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192

# A HyperLogLog sketch with 2^15 registers has a standard error of about 0.6%.
DISTINCT_SKETCH_BITS = 15

# Sketches are merged in two stages so that no single task merges those of all input partitions.
_PARTIAL_AGG_GROUPS = 256
_LONG_DIGITS = 18


def approx_quantiles(
    df: DataFrame, by: Sequence[str], measure: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return the exact ``n_values`` and named approximate quantiles (uninterpolated) per group."""
    data_type = df.schema[measure].dataType
    value, sketch_type, factor = present(df, measure), "double", 1
    if isinstance(data_type, IntegralType):
        sketch_type = "bigint"
    elif isinstance(data_type, DecimalType) and data_type.precision <= _LONG_DIGITS:
        # Scale decimals to integers, because doubles would lose precision on large amounts.
        sketch_type, factor = "bigint", 10**data_type.scale

    size = lit(QUANTILE_SKETCH_SIZE)
    partial = call_function(
        f"kll_sketch_agg_{sketch_type}", (value * factor).cast(sketch_type), size
    )
    merged = call_function(f"kll_merge_agg_{sketch_type}", col("sketch"), size)

    def get_quantile(q: float) -> Column:
        raw = call_function(
            f"kll_sketch_get_quantile_{sketch_type}", col("sketch"), lit(q)
        )
        rescaled = raw if factor == 1 else raw.cast("decimal(20,0)") / factor
        return when(col("n_values") > 0, rescaled.cast(data_type))

    return (
        _group_for_partial_agg(df, by)
        .agg(count(value).alias("n_values"), partial.alias("sketch"))
        .groupBy(*by)
        .agg(F.sum("n_values").alias("n_values"), merged.alias("sketch"))
        .select(
            *by,
            "n_values",
            *(get_quantile(q).alias(name) for name, q in fractions.items()),
        )
    )


def frequent_values(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return each text column's frequent values with ``estimated_count`` and exact ``n_values``.

    Values that make up at least ``min_share`` of a column's non-null values are always included,
    and values below half that share never are. The count error is less than
    ``0.1 * min_share * n_values``.
    """
    # Reserve an extra result slot for null, which the sketch counts separately.
    n_tracked = lit(math.ceil(40 / min_share))
    n_returned = lit(math.ceil(2 / min_share) + 1)
    partials = [
        struct(
            lit(name).alias("column_name"),
            count(column(name)).alias("n_values"),
            call_function("approx_top_k_accumulate", column(name), n_tracked).alias(
                "sketch"
            ),
        )
        for name in text_columns(df)
    ]
    if not partials:
        raise ValueError("The table has no text columns")
    merged = call_function("approx_top_k_combine", col("sketch"), n_tracked)
    top_values = call_function("approx_top_k_estimate", col("sketch"), n_returned)
    return (
        _group_for_partial_agg(df, [])
        .agg(array(*partials).alias("partials"))
        .select(inline("partials"))
        .groupBy("column_name")
        .agg(F.sum("n_values").alias("n_values"), merged.alias("sketch"))
        .select(
            "column_name",
            inline(top_values).alias("value", "estimated_count"),
            "n_values",
        )
        .filter(col("value").isNotNull())
        .filter(col("estimated_count") >= 0.75 * min_share * col("n_values"))
    )


def distinct_sketches(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``n_rows`` and a storable HLL sketch of each column's non-null values, per group."""

    def build_sketch(name: str) -> Column:
        # Hash the values first, because the sketch would otherwise ignore empty strings.
        value_hash = when(column(name).isNotNull(), xxhash64(column(name)))
        return hll_sketch_agg(value_hash, DISTINCT_SKETCH_BITS).alias(name)

    return (
        _group_for_partial_agg(df, by)
        .agg(count("*").alias("n_rows"), *map(build_sketch, columns))
        .groupBy(*by)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(hll_union_agg(c).alias(c) for c in columns),
        )
    )


def distinct_estimate(sketch: Column) -> Column:
    """Return an aggregate that merges :func:`distinct_sketches` into a distinct count estimate."""
    return hll_sketch_estimate(hll_union_agg(sketch))


def _group_for_partial_agg(df: DataFrame, by: Sequence[str]) -> GroupedData:
    return df.withColumn("_step", spark_partition_id() % _PARTIAL_AGG_GROUPS).groupBy(
        *by, "_step"
    )
