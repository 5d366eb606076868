"""Data profiling: previews, shape, data types, null counts and per-column summary statistics.

NaN is treated as missing throughout. The number of scans does not grow with the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    lit,
    posexplode,
    sort_array,
    stddev_samp,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, LongType

from tallyhouse.functions.columns import column, numeric_columns, text_columns
from tallyhouse.functions.numbers import parse_as
from tallyhouse.operators.aggregates import aggregate_per_column, unpivot_values
from tallyhouse.operators.quantiles import exact_quantiles

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def head(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by ascending ``order_by``, then the other columns, nulls first.

    The cutoff is computed from the leading sort column first, so the full scan can skip files.
    """
    sort_keys = _total_order(df, order_by)
    leading_key = sort_keys[0]
    cutoff = (
        df.select(leading_key)
        .orderBy(leading_key)
        .limit(n)
        .agg(F.max(leading_key))
        .scalar()
    )
    return (
        df.filter(leading_key.isNull() | (leading_key <= cutoff))
        .orderBy(*sort_keys)
        .limit(n)
    )


def tail(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the last ``n`` rows, using the same sort order as :func:`head`."""
    sort_keys = _total_order(df, order_by)
    leading_key = sort_keys[0]
    largest_values = df.select(leading_key).orderBy(leading_key.desc()).limit(n)
    cutoff = largest_values.agg(F.min(leading_key)).scalar()
    candidates = df.filter(leading_key.isNull() | (leading_key >= cutoff))
    return (
        candidates.orderBy(*(key.desc() for key in sort_keys))
        .limit(n)
        .orderBy(*sort_keys)
    )


def head_and_tail(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Union :func:`head` and :func:`tail`, adding ``side`` and a 1-based ``position``."""

    def number_rows(rows: DataFrame, side: str) -> DataFrame:
        sorted_rows = sort_array(collect_list(struct(*_total_order(df, order_by))))
        return (
            rows.agg(sorted_rows.alias("rows"))
            .select(posexplode("rows").alias("index", "row"))
            .select(
                lit(side).alias("side"),
                (col("index") + 1).cast("long").alias("position"),
                *(col("row")[name].alias(name) for name in df.columns),
            )
        )

    return number_rows(head(df, order_by, n), "head").union(
        number_rows(tail(df, order_by, n), "tail")
    )


def _total_order(df: DataFrame, order_by: Sequence[str]) -> list[Column]:
    return [column(name) for name in dict.fromkeys([*order_by, *df.columns])]


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    n_columns = lit(len(df.columns)).cast("long")
    return df.agg(count("*").alias("n_rows"), n_columns.alias("n_columns"))


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, name, type and non-missing count, with the table's shape."""
    counts = aggregate_per_column(
        df, df.columns, lambda value: {"n_filled": count(value), "n_rows": count("*")}
    )
    types = lit([data_type for _, data_type in df.dtypes])
    return counts.select(
        "position",
        "column_name",
        element_at(types, col("position").cast("int")).alias("data_type"),
        "n_filled",
        "n_rows",
        lit(len(df.columns)).cast("long").alias("n_columns"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return ``n_missing`` for each column. Empty strings do not count as missing."""
    counts = aggregate_per_column(
        df, df.columns, lambda value: {"n_missing": count_if(value.isNull())}
    )
    return counts.drop("position")


def describe_numeric(df: DataFrame) -> DataFrame:
    """Return count, mean, sample stddev, min, max and exact quartiles for each numeric column."""

    def summary_stats(value: Column) -> dict[str, Column]:
        number = value.cast("double")
        return {
            "count": count(number),
            "mean": avg(number),
            "std": stddev_samp(number),
            "min": F.min(number),
            "max": F.max(number),
        }

    columns = numeric_columns(df)
    quartiles = exact_quantiles(df, columns, QUARTILES)
    summary = aggregate_per_column(df, columns, summary_stats).join(
        quartiles, "column_name", "left"
    )
    return summary.select(
        "column_name", "count", "mean", "std", "min", *QUARTILES, "max"
    )


def describe_text(df: DataFrame) -> DataFrame:
    """Return the count, exact distinct count, mode and mode frequency for each text column.

    Ties for ``top`` go to the smallest value by code point.
    """
    names = text_columns(df)
    values = unpivot_values(df, {name: column(name) for name in names}, "string")
    counts = values.groupBy("column_name", "value").count()
    names_df = df.sparkSession.range(1).select(
        explode(lit(names).cast("array<string>")).alias("column_name")
    )
    mode_sort_key = when(col("count").isNotNull(), struct(-col("count"), "value"))
    return (
        counts.unionByName(names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            zeroifnull(F.sum("count")).alias("count"),
            count("value").alias("n_unique"),
            F.min(mode_sort_key)["value"].alias("top"),
            F.max("count").alias("freq"),
        )
    )


def describe(df: DataFrame) -> DataFrame:
    """Return one row per column with its kind, missing count and type-specific statistics."""
    missing_counts = aggregate_per_column(
        df,
        df.columns,
        lambda value: {"n_rows": count("*"), "n_missing": count_if(value.isNull())},
    )
    kind = (
        when(col("column_name").isin(numeric_columns(df)), "numeric")
        .when(col("column_name").isin(text_columns(df)), "text")
        .otherwise("other")
    )
    return (
        missing_counts.select(
            "column_name", "position", kind.alias("kind"), "n_rows", "n_missing"
        )
        .join(describe_numeric(df).drop("count"), "column_name", "left")
        .join(describe_text(df).drop("count"), "column_name", "left")
    )


def infer_types(raw_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits *all* values of each text column, with supporting counts.

    ``n_filled`` counts non-null values, ``n_whole`` those that parse as 64-bit integers and
    ``n_number`` those that parse as any number. The differences show how many values force a column
    to a wider type.
    """

    def type_stats(text: Column) -> dict[str, Column]:
        n_non_null = count(text)
        n_integer = count(parse_as(text, LongType(), padding=" "))
        n_numeric = count(parse_as(text, DoubleType(), padding=" "))
        n_boolean = count_if(text.rlike(r"(?i)^(?:true|false)\z"))
        return {
            "n_filled": n_non_null,
            "n_whole": n_integer,
            "n_number": n_numeric,
            "inferred_type": when(n_non_null == 0, "double")
            .when(n_integer == n_non_null, "bigint")
            .when(n_numeric == n_non_null, "double")
            .when(n_boolean == n_non_null, "boolean")
            .otherwise("string"),
        }

    return aggregate_per_column(raw_df, raw_df.columns, type_stats)
