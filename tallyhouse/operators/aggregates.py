"""Grouped sums and counts. Null keys form their own group."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from tallyhouse.functions.columns import present, total


def sum_by_keys(
    df: DataFrame, keys: Sequence[str | Column], measure: str, name: str
) -> DataFrame:
    """Sum ``measure`` by ``keys`` into column ``name``, which is null for groups with no values."""
    return df.groupBy(*keys).agg(total(df, measure).alias(name))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(dfs_by_label: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Union DataFrames, prepending a column ``name`` that holds each row's source label."""
    return union_all(
        *(df.select(lit(label).alias(name), "*") for label, df in dfs_by_label.items())
    )


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    stats_fn: Callable[[Column], Mapping[str, Column]],
    by: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per column with its 1-based ``position``, ``column_name`` and statistics.

    ``stats_fn`` receives a column with NaN replaced by null and returns its named aggregates. All
    columns are aggregated in a single scan, and an empty DataFrame still yields one row per
    column. With ``by``, the result has one row per column and group instead.
    """

    def build_stats_struct(position: int, name: str, value: Column) -> Column:
        return struct(
            lit(position).cast("long").alias("position"),
            lit(name).alias("column_name"),
            *(
                agg_expr.alias(stat_name)
                for stat_name, agg_expr in stats_fn(value).items()
            ),
        )

    if not columns:
        placeholder_df = df.select(lit(None).cast("double").alias("none"))
        return aggregate_per_column(placeholder_df, ["none"], stats_fn).limit(0)
    structs = [
        build_stats_struct(i, name, present(df, name))
        for i, name in enumerate(columns, start=1)
    ]
    return df.groupBy(*by).agg(array(*structs).alias("rows")).select(inline("rows"))


def unpivot_values(
    df: DataFrame, values: Mapping[str, Column], data_type: str
) -> DataFrame:
    """Unpivot the named expressions into ``(column_name, value)`` rows, dropping null values."""
    pairs = array(
        *(
            struct(lit(name), value.cast(data_type).alias("v"))
            for name, value in values.items()
        )
    )
    typed_pairs = pairs.cast(f"array<struct<column_name: string, value: {data_type}>>")
    return df.select(inline(typed_pairs)).filter(col("value").isNotNull())
