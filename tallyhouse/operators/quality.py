"""Data quality checks for missing values, duplicate keys and duplicate rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, zeroifnull

from tallyhouse.functions.columns import column, numeric_columns, present, text_columns
from tallyhouse.operators.aggregates import aggregate_per_column
from tallyhouse.operators.cleaning import nan_to_null


def missing_required(df: DataFrame, required: Mapping[str, str]) -> DataFrame:
    """Return a single row with ``total_rows`` and the missing count for each required column.

    ``required`` maps output aliases to input column names.
    """
    missing_counts = [
        count_if(present(df, name).isNull()).alias(alias)
        for alias, name in required.items()
    ]
    return df.agg(count("*").alias("total_rows"), *missing_counts)


def missing_before_and_after(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Return each column's ``n_missing`` before and ``n_missing_after`` mean and mode imputation.

    Imputation fully fills any numeric or text column that has at least one value and is not in
    ``exclude``, so both counts come from one scan without computing the fill values.
    """
    imputable_cols = {*numeric_columns(df), *text_columns(df)} - {*exclude}
    counts = aggregate_per_column(
        df,
        df.columns,
        lambda value: {"n_missing": count_if(value.isNull()), "n": count(value)},
    )
    is_imputed = col("column_name").isin(imputable_cols) & (col("n") > 0)
    n_missing_after = (
        when(is_imputed, 0).otherwise(col("n_missing")).alias("n_missing_after")
    )
    return counts.select("column_name", "n_missing", n_missing_after)


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, including null keys, with ``duplicate_count``."""
    counts = df.groupBy(*keys).agg(count("*").alias("duplicate_count"))
    return counts.filter(col("duplicate_count") > 1)


def key_summary(df: DataFrame, key: str) -> DataFrame:
    """Return a single row with ``n_rows``, ``n_ids`` and ``n_repeated_ids``.

    ``n_ids`` counts distinct non-null keys, and ``n_repeated_ids`` those that have duplicates.
    """
    return (
        df.groupBy(key)
        .count()
        .agg(
            zeroifnull(F.sum("count")).alias("n_rows"),
            count(key).alias("n_ids"),
            count(when(col("count") > 1, col(key))).alias("n_repeated_ids"),
        )
    )


def dedup_report(df: DataFrame) -> DataFrame:
    """Return a single row with ``rows_before`` and ``rows_after`` exact deduplication, in one scan."""
    row_counts = (
        nan_to_null(df)
        .groupBy(*map(column, df.columns))
        .agg(count("*").alias("_copies"))
    )
    return row_counts.agg(
        zeroifnull(F.sum("_copies")).alias("rows_before"),
        count("*").alias("rows_after"),
    )
