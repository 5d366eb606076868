"""Row filters. Each preserves all columns and drops rows where the filtered value is missing."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnan, lit

from tallyhouse.functions.columns import column, is_floating, mean_threshold, present


def filter_not_missing(df: DataFrame, *names: str) -> DataFrame:
    """Drop rows with null or NaN in any named column.

    Unlike ``dropna``, this supports predicate pushdown.
    """
    for name in names:
        value = column(name)
        df = df.filter(value.isNotNull())
        if is_floating(df, name):
            df = df.filter(~isnan(value))
    return df


def filter_equal(df: DataFrame, name: str, value: object) -> DataFrame:
    """Return rows where the column equals ``value``. Matching is case- and whitespace-sensitive."""
    return df.filter(column(name) == value)


def filter_above(
    df: DataFrame, measure: str, threshold: Column | Decimal | float
) -> DataFrame:
    """Return rows strictly above ``threshold``, excluding NaN, which Spark sorts above any number."""
    return filter_not_missing(df, measure).filter(column(measure) > threshold)


def above_average(df: DataFrame, measure: str) -> DataFrame:
    """Return rows where ``measure`` is strictly above its unrounded global mean."""
    return filter_above(df, measure, df.agg(mean_threshold(df, measure)).scalar())


def is_above_average(df: DataFrame, measure: str) -> Column:
    """Return a non-null boolean column flagging the rows that :func:`above_average` selects."""
    is_above = present(df, measure) > df.agg(mean_threshold(df, measure)).scalar()
    return coalesce(is_above, lit(False))
