"""Top-k, rank and row number operators that avoid moving a table to a single partition.

Values are sorted in descending order with missing values last. Ties follow SQL ``RANK``
semantics: tied rows share a rank and leave a gap after it.
"""

from __future__ import annotations

import decimal
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    get,
    lit,
    percentile_approx,
    rank,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType

from tallyhouse.functions.columns import MAX_DECIMAL_PRECISION, present
from tallyhouse.functions.numbers import build_array_literal
from tallyhouse.operators.filters import filter_not_missing
from tallyhouse.operators.skew import Lookup, row_salt_hash, running_total
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import checkpoint

_BOUNDARIES_PER_PARTITION = 4
_MAX_BOUNDARIES = 4096


def top_k(
    df: DataFrame, measure: str, k: int, ties: Sequence[str], smallest: bool = False
) -> DataFrame:
    """Return the top ``k`` rows sorted by ``measure``, breaking ties by ascending ``ties``.

    If ``smallest`` is set, ``measure`` is sorted in ascending order with missing values first.
    """
    value = present(df, measure)
    return df.orderBy(value.asc() if smallest else value.desc(), *ties).limit(k)


def is_in_top_k(
    df: DataFrame, measure: str, k: int, key: str, smallest: bool = False
) -> Column:
    """Return whether each row is in the :func:`top_k`. ``df`` must have one row per ``key``."""
    # Wrap the key in a struct so that null keys are collected and matched too.
    top_keys = top_k(df, measure, k, [key], smallest).agg(collect_list(struct(key)))
    return array_contains(top_keys.scalar(), struct(key))


def top_ranks(
    df: DataFrame, measure: str, k: int, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows with rank at most ``k`` in each ``by`` group, adding the rank as ``name``.

    The top ``k`` rows of a group determine which values qualify. All rows with those values are
    then fetched by a join, so an unbounded number of ties need not pass through a window. ``df``
    is read twice; checkpoint it first if it is expensive to compute.
    """
    df = df.withColumn(measure, present(df, measure))
    values = df.select(*by, measure)
    if by:
        row_number = F.row_number().over(Window.partitionBy(*by).orderBy(desc(measure)))
        top_rows = values.withColumn("_place", row_number).filter(col("_place") <= k)
    else:
        top_rows = top_k(values, measure, k, ties=[])
    ranked_values = (
        top_rows.groupBy(*by)
        .agg(sort_array(collect_list(struct(measure)), asc=False).alias("_best"))
        .withColumn("_value", explode(array_distinct("_best")))
        .select(*by, "_value.*", array_position("_best", col("_value")).alias(name))
    )
    return Lookup(ranked_values, [*by, measure]).join(df)


def max_rows_per_group(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Return all rows with the maximum ``measure`` per ``key``, dropping rows missing either."""
    valid_df = filter_not_missing(df, key, measure)
    max_values = valid_df.groupBy(key).agg(F.max(measure).alias(measure))
    return Lookup(max_values, [key, measure]).join(valid_df, "semi")


def row_number_by_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str
) -> DataFrame:
    """Add a 1-based row number within each ``by`` group, sorted by ``order``."""
    return running_total(df, by, order, lit(1), name)


def rank_by(df: DataFrame, measure: str, name: str) -> DataFrame:
    """Add each row's global rank: 1 plus the number of rows with a larger value."""
    ranked = with_cumulative_stats(df, measure).withColumn(name, col("rows_ahead") + 1)
    return ranked.select(*df.columns, name)


def with_cumulative_stats(df: DataFrame, measure: str) -> DataFrame:
    """Add global cumulative counts and sums, ordered by descending ``measure``.

    ``rows_ahead`` counts the rows with a larger value. ``rows_through`` and ``sum_through`` also
    include the current row and its ties. ``rows_in_all`` and ``sum_in_all`` are the grand totals.

    An unpartitioned window would sort all rows in a single task. Instead, values are split into
    range buckets at their approximate quantiles, the window is partitioned by bucket, and each
    result is offset by the totals of the preceding buckets.
    """
    bucketed = _with_range_buckets(
        checkpoint(df.withColumn(measure, present(df, measure))), measure
    )
    row_offsets, sum_offsets = _range_bucket_offsets(bucketed, measure)

    # All rows in an odd-numbered bucket are tied and need no ordering, so salt them across tasks.
    bucket = col("_band")
    all_tied = col("_band") % 2 == 1
    salt = when(all_tied, row_salt_hash(df))
    window = Window.partitionBy("_band", "_spread").orderBy(desc(measure))

    def accumulate_with_offsets(offsets: Column, agg: Column) -> Column:
        return when(all_tied, offsets[bucket + 1]).otherwise(
            offsets[bucket] + agg.over(window)
        )

    return bucketed.withColumn("_spread", salt).select(
        *df.columns,
        (row_offsets[bucket] + rank().over(window) - 1).alias("rows_ahead"),
        accumulate_with_offsets(row_offsets, count("*")).alias("rows_through"),
        accumulate_with_offsets(sum_offsets, F.sum(measure)).alias("sum_through"),
        element_at(row_offsets, -1).alias("rows_in_all"),
        element_at(sum_offsets, -1).alias("sum_in_all"),
    )


def _with_range_buckets(df: DataFrame, measure: str) -> DataFrame:
    """Add each row's range bucket index as ``_band``.

    Boundaries are in descending order. Bucket ``2i`` holds values between boundaries ``i - 1`` and
    ``i``, and bucket ``2i + 1`` holds values equal to boundary ``i``. A very frequent value is a
    quantile, so it gets its own odd-numbered bucket. Missing values get the last odd-numbered one.
    """
    n_ranges = min(
        _BOUNDARIES_PER_PARTITION * shuffle_partitions(df.sparkSession), _MAX_BOUNDARIES
    )
    fractions = build_array_literal(
        [i / n_ranges for i in range(1, n_ranges)], DoubleType()
    )
    quantiles = df.agg(percentile_approx(measure, fractions, 4 * n_ranges)).first()[0]
    boundaries = sorted(set(quantiles or []), reverse=True)
    boundary_array = build_array_literal(boundaries, df.schema[measure].dataType)
    value, n_above = col(measure), col("_band")

    # Binary search for the number of boundaries above the value, using one projection per step.
    df = df.withColumn("_band", lit(0))
    for step in (2**bit for bit in reversed(range(len(boundaries).bit_length()))):
        is_above = get(boundary_array, n_above + (step - 1)) > value
        df = df.withColumn("_band", when(is_above, n_above + step).otherwise(n_above))
    return df.withColumn(
        "_band",
        when(value.isNull(), 2 * len(boundaries) + 1)
        .when(get(boundary_array, n_above) == value, 2 * n_above + 1)
        .otherwise(2 * n_above),
    )


def _range_bucket_offsets(bucketed: DataFrame, measure: str) -> tuple[Column, Column]:
    """Return row count and sum offset arrays, where element ``b`` totals buckets before ``b``."""
    totals_df = bucketed.groupBy("_band").agg(
        count("*").alias("rows"), zeroifnull(F.sum(measure)).alias("sum")
    )
    # Safe to collect: at most 2 * _MAX_BOUNDARIES rows.
    totals = {row["_band"]: row for row in totals_df.collect()}

    def build_offsets(name: str) -> Column:
        values = [
            totals[b][name] if b in totals else 0
            for b in range(max(totals, default=0) + 1)
        ]
        with decimal.localcontext(decimal.Context(prec=MAX_DECIMAL_PRECISION)):
            return build_array_literal(
                accumulate(values, initial=0), totals_df.schema[name].dataType
            )

    return build_offsets("rows"), build_offsets("sum")
