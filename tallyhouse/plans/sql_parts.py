"""DuckDB expressions and subqueries shared by the reference SQL of multiple queries."""

from pyspark.sql.types import StructType

from tallyhouse import schemas

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_PADDING = r"[ \t\n\v\f\r]*"
_PATTERN_OF_TYPE = {
    "bigint": "[+-]?[0-9]+",
    "decimal(18,4)": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)",
    "double": NUMBER_PATTERN,
}


def parse_date_sql(expr: str) -> str:
    """Build SQL that parses a month/day/year string as a date, or null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
        AND {expr} NOT LIKE '%/0000' THEN try_strptime({expr}, '%m/%d/%Y')::DATE END"""


def try_cast_sql(expr: str, data_type: str) -> str:
    """Build SQL that casts a string to ``data_type``, or null if it cannot be parsed."""
    if data_type == "string":
        return expr
    matches = f"regexp_full_match({expr}, '{_PADDING}{_PATTERN_OF_TYPE[data_type]}{_PADDING}')"
    return f"CASE WHEN {matches} THEN try_cast({expr} AS {data_type}) END"


ORDERED_ON = parse_date_sql("order_date")
ORDER_MONTH = f"strftime({ORDERED_ON}, '%Y-%m')"
PARSED_PRICE = try_cast_sql("""translate(final_price, '"₹,', '')""", "double")
CUSTOMER_COLUMNS = "customer_id, customer_name, segment, country, city, state, region"
ORDER_COLUMNS = "order_id, order_date, ship_date, ship_mode, customer_id"
PRODUCT_COLUMNS = "product_id, category, sub_category, product_name"

CORRECTED_LINES = """(
    FROM order_lines ANTI JOIN line_corrections USING (line_id)
    UNION ALL
    SELECT DISTINCT * EXCLUDE (change_id, change_kind) FROM line_corrections
    QUALIFY change_id = max(change_id) OVER (PARTITION BY line_id) AND change_kind <> 'delete')"""


def joined_totals_sql(lines_table: str) -> str:
    """Build SQL for ``joined_total`` per customer ID and name by joining the customer dimension."""
    return f"""(
    SELECT customer_id, customer_name, sum(sales) AS joined_total
    FROM (SELECT DISTINCT {CUSTOMER_COLUMNS} FROM {lines_table})
    JOIN (SELECT customer_id, sales FROM {lines_table}) USING (customer_id) GROUP BY ALL)"""


def _parse_records_sql(table: str, record_expr: str) -> str:
    return f"""(
    SELECT file_name, record, list_transform(
        list_transform(
            CASE WHEN regexp_full_match(record, '(("([^"]|"")*"|[^",]*),)*"([^"]|"")*') THEN []
                ELSE regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1) END,
            lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END),
        lambda f: CASE WHEN f NOT IN ('', 'NA', 'N/A', 'NULL', 'nan') THEN f END) AS fields
    FROM (SELECT file_name, {record_expr} AS record FROM {table} WHERE record_no > 0))"""


def _validate_records_sql(records: str, schema: StructType) -> str:
    raw_exprs = [f"fields[{i}]" for i in range(1, len(schema) + 1)]
    cast_exprs = [
        try_cast_sql(raw, field.dataType.simpleString())
        for raw, field in zip(raw_exprs, schema)
    ]
    all_casts_valid = " AND ".join(
        f"({raw} IS NULL) = ({cast} IS NULL)"
        for raw, cast in zip(raw_exprs, cast_exprs)
    )
    columns = ", ".join(
        f"{cast} AS {name}" for cast, name in zip(cast_exprs, schema.names)
    )
    return f"""(
    SELECT file_name, {columns}, CASE
        WHEN record = '' THEN 'empty' WHEN len(fields) <> {len(schema)} THEN 'bad_shape'
        WHEN {all_casts_valid} THEN 'loaded' ELSE 'bad_number' END AS verdict
    FROM {records})"""


def _accepted_rows_sql(validated_records: str) -> str:
    return f"(SELECT * EXCLUDE (file_name, verdict) FROM {validated_records} WHERE verdict = 'loaded')"


_LATIN1_TEXT = """coalesce(array_to_string(list_transform(
    regexp_extract_all(hex(record_bytes), '..'), lambda b: chr(('0x' || b)::INT)), ''), '')"""

# Archived records are split into ``fields``, cast and validated (``verdict``), then filtered to
# the accepted rows.
LISTING_RECORDS = _parse_records_sql("listing_csv", "record_text")
SALES_RECORDS = _parse_records_sql("order_line_csv", _LATIN1_TEXT)
VALIDATED_SALES_RECORDS = _validate_records_sql(SALES_RECORDS, schemas.SALES_LINE)
LOADED_LISTINGS = _accepted_rows_sql(
    _validate_records_sql(LISTING_RECORDS, schemas.LISTING)
)
LOADED_LINES = _accepted_rows_sql(VALIDATED_SALES_RECORDS)


def nan_to_null_sql(listings: str) -> str:
    """Build SQL that replaces NaN with null in the listings."""
    return f"""(SELECT * REPLACE (
        CASE WHEN NOT isnan(list_price) THEN list_price END AS list_price,
        CASE WHEN NOT isnan(rating) THEN rating END AS rating)
    FROM {listings})"""


def impute_mean_sql(listings: str) -> str:
    """Build SQL that imputes missing numeric listing values with the column mean."""
    numeric_columns = ("list_price", "rating", "stock")
    replacements = ", ".join(
        f"coalesce({name}, avg({name}) OVER ()) AS {name}" for name in numeric_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {nan_to_null_sql(listings)})"


def impute_mode_sql(listings: str) -> str:
    """Build SQL that imputes missing string listing values with the column mode."""
    replacements = ", ".join(
        f"""coalesce({name}, (SELECT {name} FROM given WHERE {name} IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS {name}"""
        for name in ("title", "category", "final_price", "seller", "description")
    )
    return f"(WITH given AS (FROM {listings}) SELECT * REPLACE ({replacements}) FROM given)"


def impute_and_parse_sql(listings: str) -> str:
    """Build SQL that imputes missing listing values and parses prices."""
    imputed = impute_mean_sql(impute_mode_sql(listings))
    return f"(SELECT * REPLACE ({PARSED_PRICE} AS final_price) FROM {imputed})"


def clean_listings_sql(listings: str) -> str:
    """Build SQL that applies all cleaning steps to the listings."""
    return f"""(SELECT DISTINCT *, 1::BIGINT AS quantity, final_price AS total_amount
    FROM {impute_and_parse_sql(listings)})"""


def numeric_summary_sql(listings: str) -> str:
    """Build SQL for the count, mean, stddev, min, max and quartiles per numeric listing column."""
    summaries = " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, count(v) AS count, avg(v) AS mean,
            stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25,
            quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
        FROM (SELECT {name}::DOUBLE AS v FROM given)"""
        for name in ("product_id", "list_price", "rating", "stock")
    )
    return f"(WITH given AS {nan_to_null_sql(listings)} {summaries})"


def text_summary_sql(table: str, schema: StructType) -> str:
    """Build SQL for the count, distinct count and mode of each string column."""
    summaries = " UNION ALL ".join(
        f"""SELECT '{field.name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS count,
            count(*) AS n_unique, first(v ORDER BY n DESC, v) AS top, max(n) AS freq
        FROM (SELECT {field.name} AS v, count(*) AS n FROM given GROUP BY 1) WHERE v IS NOT NULL"""
        for field in schema
        if field.dataType.simpleString() == "string"
    )
    return f"(WITH given AS (FROM {table}) {summaries})"
