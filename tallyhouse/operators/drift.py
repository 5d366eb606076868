"""Per-column distribution drift between a stored table and a new one."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.functions.columns import numeric_columns, present
from tallyhouse.operators.aggregates import union_all
from tallyhouse.operators.skew import running_total
from tallyhouse.sources.scratch import checkpoint

_SIDES = ("stored", "new")


def column_drift(
    stored_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row of drift metrics for each of ``columns``, scanning each table once.

    ``missing_stored`` and ``missing_new`` are the fractions of missing values, and ``n_unseen``
    counts new rows whose value is absent from the stored table. ``distance`` ranges from 0 to 1:
    the Kolmogorov-Smirnov statistic for numeric columns, otherwise the total variation distance.
    It is null if either side has no values.
    """
    name_col = col("column_name")
    numeric_cols = set(numeric_columns(stored_df))
    value_structs = [
        _column_value_struct(stored_df, column, column in numeric_cols)
        for column in columns
    ]
    unpivoted_dfs = [
        table.select(lit(side).alias("side"), inline(array(*value_structs)))
        for side, table in zip(_SIDES, (stored_df, new_df))
    ]
    counts = checkpoint(
        union_all(*unpivoted_dfs)
        .groupBy(name_col, "text", "number")
        .agg(*(count_if(col("side") == side).alias(side) for side in _SIDES))
    )

    has_value = col("text").isNotNull() | col("number").isNotNull()
    totals = counts.groupBy(name_col).agg(
        *(F.sum(side).alias(f"rows_{side}") for side in _SIDES),
        *(
            F.sum(col(side) * has_value.cast("int")).alias(f"values_{side}")
            for side in _SIDES
        ),
    )
    stored_fraction, new_fraction = (
        try_divide(side, f"values_{side}") for side in _SIDES
    )
    # The totals have only one row per column, so they are safe to broadcast.
    values = counts.filter(has_value).join(broadcast(totals), "column_name")
    values = values.withColumn("gap", stored_fraction - new_fraction)
    numeric_values = values.filter(col("number").isNotNull())
    metrics = (
        union_all(
            running_total(
                numeric_values,
                ["column_name"],
                [col("number")],
                col("gap"),
                "gap_so_far",
            ),
            values.filter(col("number").isNull()),
        )
        .groupBy(name_col)
        .agg(
            F.sum(when(col("stored") == 0, col("new"))).alias("n_unseen"),
            coalesce(F.max(F.abs("gap_so_far")), F.sum(F.abs("gap")) / 2).alias(
                "distance"
            ),
        )
    )

    def missing_rate(side: str) -> Column:
        n_rows = col(f"rows_{side}")
        return try_divide(n_rows - col(f"values_{side}"), n_rows).alias(
            f"missing_{side}"
        )

    names_df = stored_df.sparkSession.range(1).select(
        explode(lit([*columns])).alias("column_name")
    )
    report = names_df.join(totals, "column_name", "left").join(
        metrics, "column_name", "left"
    )
    n_unseen = zeroifnull("n_unseen").alias("n_unseen")
    return report.select(name_col, *map(missing_rate, _SIDES), n_unseen, "distance")


def _column_value_struct(table: DataFrame, column: str, is_numeric: bool) -> Column:
    value = present(table, column)
    text, number = (lit(None), value) if is_numeric else (value, lit(None).cast("byte"))
    return struct(
        lit(column).alias("column_name"),
        text.cast("string").alias("text"),
        number.alias("number"),
    )
