"""Column selection, imputation, price parsing, deduplication and derived amounts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, struct

from tallyhouse.functions import numbers
from tallyhouse.functions.columns import column, numeric_columns, present, text_columns
from tallyhouse.operators.aggregates import aggregate_per_column
from tallyhouse.operators.profiling import describe_text
from tallyhouse.operators.skew import Lookup

# Maps each column name to its fill value, or to None if all of the column's values are missing.
FillValues = Mapping[str, float | str | None]


def select_by_type(df: DataFrame, kind: Literal["numeric", "text"]) -> DataFrame:
    """Select the numeric or text columns in schema order, based on data type rather than values."""
    selectors = {"numeric": numeric_columns, "text": text_columns}
    if kind not in selectors:
        raise ValueError(f"kind must be 'numeric' or 'text', not {kind!r}")
    return df.select(*map(column, selectors[kind](df)))


def column_means(df: DataFrame, exclude: Sequence[str] = ()) -> FillValues:
    """Return the mean of each numeric column. Pass ID columns in ``exclude``."""
    names = [name for name in numeric_columns(df) if name not in exclude]
    means = aggregate_per_column(
        df, names, lambda value: {"mean": avg(value.cast("double"))}
    )
    return dict(means.select("column_name", "mean").collect())


def column_modes(df: DataFrame, exclude: Sequence[str] = ()) -> FillValues:
    """Return the mode of each text column. Ties go to the smallest value by code point."""
    return dict(describe_text(df.drop(*exclude)).select("column_name", "top").collect())


def fill_missing(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Replace nulls and NaNs with ``fill_values``. Also supports streaming DataFrames.

    Filled numeric columns are cast to double so that fractional means are not truncated.
    """
    numeric_cols = numeric_columns(df)
    return df.withColumns(
        {
            name: coalesce(
                (
                    present(df, name).cast("double")
                    if name in numeric_cols
                    else column(name)
                ),
                lit(value),
            )
            for name, value in fill_values.items()
        }
    )


def impute_mean(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Impute missing values in each numeric column with the column mean."""
    return fill_missing(df, column_means(df, exclude))


def impute_mode(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Impute missing values in each text column with the column mode."""
    return fill_missing(df, column_modes(df, exclude))


def impute_group_mean(
    df: DataFrame, by: Sequence[str], exclude: Sequence[str] = ()
) -> DataFrame:
    """Impute missing numeric values with the group mean, falling back to the global mean."""
    global_means = column_means(df, [*by, *exclude])
    if not global_means:
        return df
    values = {name: present(df, name).cast("double") for name in global_means}
    group_means = df.groupBy(*by).agg(
        struct(*(avg(value).alias(name) for name, value in values.items())).alias(
            "_means"
        )
    )
    imputed_cols = {
        name: coalesce(value, col("_means")[name], lit(global_means[name]))
        for name, value in values.items()
    }
    return (
        Lookup(group_means, by)
        .join(df, "left")
        .withColumns(imputed_cols)
        .drop("_means")
    )


def parse_prices(
    df: DataFrame, name: str, formatting_chars: str = numbers.PRICE_FORMATTING_CHARS
) -> DataFrame:
    """Parse a column of formatted price strings as doubles. Invalid prices become null."""
    return df.withColumn(name, numbers.parse_price(column(name), formatting_chars))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every column."""
    return df.select(*(present(df, name).alias(name) for name in df.columns))


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows across all columns, treating null and NaN as equal."""
    return nan_to_null(df).distinct()


def derive_amount(df: DataFrame, price_col: str, quantity: int = 1) -> DataFrame:
    """Add a constant ``quantity`` column and compute ``total_amount`` as price times quantity."""
    units = lit(quantity).cast("long")
    return df.withColumn("quantity", units).withColumn(
        "total_amount", column(price_col) * units
    )
