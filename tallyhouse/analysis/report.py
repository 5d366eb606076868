"""The standard sales report in long format, with one ``(section, label, value)`` row per metric."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.analysis import sales, trends, validation
from tallyhouse.functions.columns import present, total
from tallyhouse.functions.numbers import safe_divide
from tallyhouse.operators.aggregates import union_all
from tallyhouse.operators.quality import duplicate_keys

N_BEST_SELLERS = 10


def sales_report(lines: DataFrame) -> DataFrame:
    """Report counts and quality checks (with null labels), totals, trend and best sellers."""

    def build_top_k_section(section: str, key: str) -> DataFrame:
        report_cols = _build_report_columns(section, col(key), col("total_sales"))
        return sales.get_top_k_by_sales(lines, key, N_BEST_SELLERS).select(*report_cols)

    repeated_order_cols = _build_report_columns(
        "repeated_orders", lit(None), count("*")
    )
    return union_all(
        _build_rollup_sections(lines),
        duplicate_keys(lines, ["order_id"]).agg(*repeated_order_cols),
        build_top_k_section("top_products", "product_name"),
        build_top_k_section("top_customers", "customer_name"),
    )


def _build_rollup_sections(lines: DataFrame) -> DataFrame:
    """Build the sections that roll up from a single aggregation by region, category and month."""
    keys = ["region", "category", "month"]
    conditions = {
        "total_rows": lit(True),
        "west": col("region") == sales.FOCUS_REGION,
        "technology": col("category") == sales.FOCUS_CATEGORY,
        "large": present(lines, "sales") > sales.LARGE_SALE_THRESHOLD,
        **validation.build_missing_flags(lines),
    }
    measures = {
        "amount": total(lines, "sales"),
        "n_amounts": count(present(lines, "sales")),
        "units": F.sum(col("quantity").cast("decimal(38,0)")),
        **{section: count_if(condition) for section, condition in conditions.items()},
    }
    base_agg = lines.groupBy(
        "region", "category", trends.get_order_month(lines).alias("month")
    ).agg(*(measure.alias(name) for name, measure in measures.items()))

    labels = {**{key: col(key) for key in keys}, "all": lit(None)}
    levels = create_map(
        *(expr for key, label in labels.items() for expr in (lit(key), label))
    )
    # Add a placeholder grand-total row so that counts are reported even for empty input.
    placeholder = lines.sparkSession.range(1, numPartitions=1).select(
        lit("all").alias("level")
    )
    rollups = (
        union_all(
            base_agg.select(explode(levels).alias("level", "label"), *measures),
            placeholder,
        )
        .groupBy("level", "label")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )

    metrics = [
        *((key, key, col("amount")) for key in keys),
        ("category", "category_mean", safe_divide(col("amount"), col("n_amounts"))),
        ("category", "category_quantity", col("units")),
        *(("all", section, zeroifnull(section)) for section in conditions),
    ]
    row_structs = [
        when(
            col("level") == level,
            struct(*_build_report_columns(section, col("label"), value)),
        )
        for level, section, value in metrics
    ]
    return rollups.select(inline(array_compact(array(*row_structs))))


def _build_report_columns(section: str, label: Column, value: Column) -> list[Column]:
    return [
        lit(section).alias("section"),
        label.cast("string").alias("label"),
        value.cast("double").alias("value"),
    ]
