"""Exact, linearly interpolated quantiles.

Spark's built-in ``percentile`` merges every distinct value of a group in a single task's memory.
This module instead builds a histogram and looks up the target ranks in its cumulative counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    create_map,
    floor,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
)

from tallyhouse.functions.columns import present
from tallyhouse.operators.aggregates import aggregate_per_column, unpivot_values
from tallyhouse.operators.skew import running_total
from tallyhouse.sources.scratch import checkpoint

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000

# Input splits are assigned round-robin to _SKETCH_GROUPS groups, in runs of _ADJACENT_SPLITS.
_SKETCH_GROUPS = 256
_ADJACENT_SPLITS = 16


def interpolated_quantile(
    fraction: float,
    value: Column,
    count: Column,
    cumulative_count: Column,
    n_values: Column,
) -> Column:
    """Aggregate a histogram to the interpolated value at 0-based rank ``fraction * (n_values - 1)``.

    Each input row holds a distinct value, its count and its inclusive cumulative count.
    """
    rank = lit(fraction) * (n_values - 1)

    def value_at(index: Column) -> Column:
        return F.max(
            when(
                (cumulative_count - count <= index) & (index < cumulative_count), value
            )
        )

    lower = value_at(floor(rank))
    upper = value_at(ceil(rank))
    weight = F.max(rank - floor(rank))
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Return ``column_name`` and the named quantiles for each of ``columns`` that has any value.

    The first scan uses a quantile sketch to estimate a narrow bracket around each quantile. The
    second collapses all values between adjacent brackets into one, which preserves the target
    ranks while reducing the shuffle size.
    """
    values, count_entries = {}, []
    for name, n, lower_bounds, upper_bounds in _estimate_brackets(
        df, columns, list(fractions.values())
    ).collect():
        value = present(df, name).cast("double")
        # With fewer values, the margin may not cover both neighbours of a target rank.
        values[name] = (
            _collapse_outside_brackets(value, lower_bounds, upper_bounds)
            if n >= 2 * SKETCH_ACCURACY
            else value
        )
        count_entries += [lit(name), lit(n)]
    counts = checkpoint(
        unpivot_values(df, values, "double").groupBy("column_name", "value").count()
    )
    histogram = running_total(
        counts, ["column_name"], [col("value")], col("count"), "through"
    )

    n_values = create_map(*count_entries).cast("map<string, long>")[col("column_name")]
    histogram_cols = col("value"), col("count"), col("through"), n_values
    return histogram.groupBy("column_name").agg(
        *(
            interpolated_quantile(q, *histogram_cols).alias(name)
            for name, q in fractions.items()
        )
    )


def _estimate_brackets(
    df: DataFrame, columns: Sequence[str], fractions: Sequence[float]
) -> DataFrame:
    """Return each column's value count and the lower and upper bounds around its quantiles.

    A single task cannot merge the sketches from every input split, so splits are sketched in
    groups. A global quantile lies between the minimum and maximum of the per-group quantiles.
    """
    margin = 3 / SKETCH_ACCURACY
    bound_fractions = [
        min(max(q + offset, 0.0), 1.0)
        for offset in (-margin, margin)
        for q in fractions
    ]

    def sketch(value: Column) -> dict[str, Column]:
        approx_quantiles = percentile_approx(
            value.cast("double"), bound_fractions, SKETCH_ACCURACY
        )
        return {"n": F.count(value), "edges": approx_quantiles}

    group_id = floor(spark_partition_id() / _ADJACENT_SPLITS) % _SKETCH_GROUPS
    bounds = [col("edges")[i] for i in range(len(bound_fractions))]
    lower_bounds = map(F.min, bounds[: len(fractions)])
    upper_bounds = map(F.max, bounds[len(fractions) :])
    by_column = aggregate_per_column(df, columns, sketch, by=[group_id]).groupBy(
        "column_name"
    )
    return by_column.agg(F.sum("n"), array(*lower_bounds), array(*upper_bounds))


def _collapse_outside_brackets(
    value: Column, lower_bounds: Sequence[float], upper_bounds: Sequence[float]
) -> Column:
    """Keep values inside a bracket and map the rest to the preceding bracket's upper bound."""
    collapsed = when(value.isNull(), value)
    previous_upper = float("-inf")
    for lower, upper in sorted(zip(lower_bounds, upper_bounds)):
        collapsed = collapsed.when(value < lower, previous_upper).when(
            value <= upper, value
        )
        previous_upper = upper
    return collapsed.otherwise(previous_upper)
