"""Previews, column profiles and data quality audits."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.analysis import validation
from tallyhouse.analysis.listings import ID_COLUMNS
from tallyhouse.functions.columns import text_columns
from tallyhouse.jobs import audits
from tallyhouse.operators import dependencies, drift, profiling, quality, sketches
from tallyhouse.plans import sql_parts as sql
from tallyhouse.sources import archive, deliveries
from tallyhouse.sources.csv_format import SALES_FILES
from tallyhouse.sources.dataset import listings, order_lines
from tallyhouse.sources.warehouse import Warehouse

_ARRIVAL_ORDER = ", ".join(
    f"{name} NULLS FIRST" for name in ("loaded_at", *schemas.SALES_LINE.names)
)
_REVERSE_ARRIVAL_ORDER = _ARRIVAL_ORDER.replace("NULLS FIRST", "DESC NULLS LAST")


def preview_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five order lines by load time."""
    return profiling.head(order_lines(spark, data_dir), ["loaded_at"])


PREVIEW_HEAD_SQL = f"FROM order_lines ORDER BY {_ARRIVAL_ORDER} LIMIT 5"


def preview_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last five order lines by load time."""
    return profiling.tail(order_lines(spark, data_dir), ["loaded_at"])


PREVIEW_TAIL_SQL = f"""
FROM (FROM order_lines ORDER BY {_REVERSE_ARRIVAL_ORDER} LIMIT 5) ORDER BY {_ARRIVAL_ORDER}"""


def preview_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five order lines by load time, with ``side`` and ``position``."""
    return profiling.head_and_tail(order_lines(spark, data_dir), ["loaded_at"])


PREVIEW_HEAD_TAIL_SQL = f"""
SELECT side, row_number() OVER (PARTITION BY side ORDER BY {_ARRIVAL_ORDER}) AS position,
    * EXCLUDE (side)
FROM (SELECT 'head' AS side, * FROM ({PREVIEW_HEAD_SQL})
    UNION ALL SELECT 'tail', * FROM ({PREVIEW_TAIL_SQL}))"""


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary order lines, scanning only as much of the table as needed."""
    return order_lines(spark, data_dir).limit(10)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order lines."""
    return profiling.shape(order_lines(spark, data_dir)).selectExpr(
        "n_rows AS total_rows"
    )


ROW_COUNT_SQL = "SELECT count(*) AS total_rows FROM order_lines"


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the listings."""
    return profiling.shape(listings(spark, data_dir))


TABLE_SHAPE_SQL = """
SELECT count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE listings)) AS n_columns FROM listings"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line column's name, type and non-null count, plus the table shape."""
    return profiling.column_profile(order_lines(spark, data_dir))


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT {position}::BIGINT AS position, '{field.name}' AS column_name,
    '{field.dataType.simpleString()}' AS data_type, count({field.name}) AS n_filled,
    count(*) AS n_rows, {len(schemas.STORED_LINE)}::BIGINT AS n_columns
FROM order_lines""" for position, field in enumerate(schemas.STORED_LINE, start=1))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, stddev, min, max and exact quartiles per numeric listing column."""
    return profiling.describe_numeric(listings(spark, data_dir))


DESCRIBE_NUMERIC_SQL = f"FROM {sql.numeric_summary_sql('listings')}"


def describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, distinct count and mode for each string column of the order lines."""
    return profiling.describe_text(order_lines(spark, data_dir))


DESCRIBE_TEXT_SQL = f"FROM {sql.text_summary_sql('order_lines', schemas.STORED_LINE)}"


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely hot keys: values making up at least 1% of an order line string column."""
    return sketches.frequent_values(order_lines(spark, data_dir), min_share=0.01)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per listing column before and after imputation."""
    return quality.missing_before_and_after(listings(spark, data_dir), ID_COLUMNS)


NULL_COUNTS_SQL = f"""
WITH raw AS {sql.nan_to_null_sql("listings")}, filled AS {sql.impute_mean_sql(sql.impute_mode_sql("listings"))}
SELECT column_name, n_missing, n_missing_after
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM raw)
    ON COLUMNS(*) INTO NAME column_name VALUE n_missing)
JOIN (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM filled)
    ON COLUMNS(*) INTO NAME column_name VALUE n_missing_after) USING (column_name)"""


def missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all order lines and those missing a customer name, product name or sales amount."""
    return quality.missing_required(
        order_lines(spark, data_dir), validation.REQUIRED_COLUMNS
    )


MISSING_REQUIRED_SQL = """
SELECT count(*) AS total_rows, count(*) - count(customer_name) AS missing_customer_names,
    count(*) - count(product_name) AS missing_product_names,
    count(*) - count(sales) AS missing_sales
FROM order_lines"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order IDs that appear on multiple lines; most are multi-product orders."""
    return quality.duplicate_keys(order_lines(spark, data_dir), ["order_id"])


DUPLICATE_KEYS_SQL = """
SELECT order_id, count(*) AS duplicate_count FROM order_lines GROUP BY 1 HAVING count(*) > 1"""


def dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings before and after removing exact duplicates."""
    return quality.dedup_report(listings(spark, data_dir))


DEDUP_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM listings) AS rows_before, count(*) AS rows_after
FROM (SELECT DISTINCT * FROM {sql.nan_to_null_sql("listings")})"""


def line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the valid order lines and return the quarantined ones with their failure reasons."""
    warehouse = Warehouse.in_scratch(spark, "validation")
    return audits.validate_lines(warehouse, order_lines(spark, data_dir))


LINE_VALIDATION_SQL = f"""
SELECT *, customer_name IS NULL AS missing_customer_name,
    product_name IS NULL AS missing_product_name, sales IS NULL AS missing_sales,
    {sql.ORDERED_ON} IS NULL AS bad_order_date
FROM order_lines
WHERE missing_customer_name OR missing_product_name OR missing_sales OR bad_order_date"""


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure functional dependency strength for each pair of order line string columns."""
    lines_df = order_lines(spark, data_dir)
    return dependencies.column_dependencies(lines_df, text_columns(lines_df))


_LINE_TEXTS = [
    field.name for field in schemas.SALES_LINE if field.dataType.typeName() == "string"
]

COLUMN_DEPENDENCIES_SQL = f"""
WITH names AS (SELECT unnest({_LINE_TEXTS}) AS name),
cells AS MATERIALIZED (
    SELECT number, unnest({_LINE_TEXTS}) AS name, unnest([{", ".join(_LINE_TEXTS)}]) AS value
    FROM (SELECT *, row_number() OVER () AS number FROM order_lines)),
together AS (
    SELECT a.name AS determinant, b.name AS dependent, a.value AS known, b.value, count(*) AS n
    FROM cells a JOIN cells b USING (number) WHERE a.value IS NOT NULL GROUP BY ALL),
keys AS (
    SELECT determinant, dependent, known, sum(n) AS n_all, max(n) AS n_most
    FROM together GROUP BY ALL)
SELECT a.name AS determinant, b.name AS dependent, coalesce(sum(n_all), 0)::BIGINT AS n_rows,
    count(known) AS n_keys, count(*) FILTER (n_most < n_all) AS n_conflicting,
    coalesce(sum(n_all - n_most), 0)::BIGINT AS n_violations, sum(n_most) / sum(n_all) AS strength
FROM names a JOIN names b ON a.name <> b.name
LEFT JOIN keys ON keys.determinant = a.name AND keys.dependent = b.name GROUP BY 1, 2"""


def delivery_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure null-rate and distribution drift between the sales files and stored order lines."""
    input_dir = archive.restore(spark, data_dir, archive.SALES)
    incoming_df = deliveries.read_accepted(spark, input_dir, SALES_FILES)
    return drift.column_drift(
        order_lines(spark, data_dir), incoming_df, schemas.SALES_LINE.names[1:]
    )


DELIVERY_DRIFT_JOB_SQL = f"""
WITH lines AS MATERIALIZED (
    SELECT *, 1 AS old FROM order_lines
    UNION ALL BY NAME SELECT *, 0 AS old FROM {sql.LOADED_LINES})
""" + " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name,
    (SELECT avg(({name} IS NULL)::INT) FROM lines WHERE old = 1) AS missing_stored,
    (SELECT avg(({name} IS NULL)::INT) FROM lines WHERE old = 0) AS missing_new,
    coalesce(sum(n_new) FILTER (n_old = 0), 0)::BIGINT AS n_unseen,
    {"sum(abs(gap)) / 2" if name in _LINE_TEXTS else "max(abs(gap_so_far))"} AS distance
FROM (
    SELECT *, sum(gap) OVER (ORDER BY {name}) AS gap_so_far
    FROM (
        SELECT *,
            n_old / nullif(sum(n_old) OVER (), 0) - n_new / nullif(sum(n_new) OVER (), 0) AS gap
        FROM (
            SELECT {name}, sum(old) AS n_old, sum(1 - old) AS n_new
            FROM lines WHERE {name} IS NOT NULL GROUP BY 1)))"""
    for name in schemas.SALES_LINE.names[1:]
)
