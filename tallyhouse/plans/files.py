"""Reading, auditing and exporting CSV files."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.jobs import audits, loading
from tallyhouse.operators.aggregates import union_labelled
from tallyhouse.operators.profiling import infer_types
from tallyhouse.plans import sql_parts as sql
from tallyhouse.sources import archive, csv_files, dataset, deliveries
from tallyhouse.sources.csv_format import LISTING_FILES, SALES_FILES
from tallyhouse.sources.csv_records import list_files
from tallyhouse.sources.scratch import new_folder
from tallyhouse.sources.warehouse import Warehouse


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the UTF-8 listing files into typed rows, dropping malformed records."""
    folder = archive.restore(spark, data_dir, archive.LISTINGS)
    return deliveries.read_accepted(spark, folder, LISTING_FILES)


CSV_SCAN_SQL = f"FROM {sql.LOADED_LISTINGS}"


def csv_scan_latin1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Latin-1 sales files into typed rows, dropping malformed records."""
    folder = archive.restore(spark, data_dir, archive.SALES)
    return deliveries.read_accepted(spark, folder, SALES_FILES)


CSV_SCAN_LATIN1_SQL = f"FROM {sql.LOADED_LINES}"


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listing files, inferring column names from the headers and types from all values."""
    folder = archive.restore(spark, data_dir, archive.LISTINGS)
    if list_files(spark, folder).isEmpty():
        return spark.createDataFrame([], schemas.LISTING)
    warehouse = Warehouse.in_scratch(spark, "inferred")
    loading.load_files(
        warehouse, folder, "listings", deliveries.infer_layout(spark, folder)
    )
    return warehouse.table("listings")


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and supporting counts for each listing and sales file column."""
    types_by_source = {}
    for name, layout in archive.LAYOUTS.items():
        fields = deliveries.split_fields(archive.read(spark, data_dir, name), layout)
        types_by_source[name] = infer_types(
            fields.filter("has_all_fields").select(*layout.schema.names)
        )
    return union_labelled(types_by_source, "source")


CSV_TYPE_INFERENCE_SQL = " UNION ALL ".join(
    f"""
SELECT '{source}' AS source, position, {names}[position] AS column_name, count(v) AS n_filled,
    count(try_cast(v AS BIGINT)) FILTER (regexp_full_match(v, ' *[+-]?[0-9]+ *')) AS n_whole,
    count(v) FILTER (regexp_full_match(v, ' *{sql.NUMBER_PATTERN} *')) AS n_number,
    CASE WHEN n_filled = 0 THEN 'double' WHEN n_whole = n_filled THEN 'bigint'
        WHEN n_number = n_filled THEN 'double'
        WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean' ELSE 'string' END
        AS inferred_type
FROM generate_series(1, {len(names)}) AS positions(position)
LEFT JOIN (
    SELECT unnest(fields) AS v, generate_subscripts(fields, 1) AS position
    FROM {records} WHERE len(fields) = {len(names)}) USING (position)
GROUP BY position"""
    for source, records, names in (
        ("listing_csv", sql.LISTING_RECORDS, schemas.LISTING.names),
        ("order_line_csv", sql.SALES_RECORDS, schemas.SALES_LINE.names),
    )
)


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the received, rejected (by reason) and loaded records in each sales file."""
    records = archive.read(spark, data_dir, archive.SALES)
    return audits.audit_sales_records(
        Warehouse.in_scratch(spark, "load_audit"), records
    )


CSV_LOAD_AUDIT_SQL = f"""
SELECT file_name, count(verdict) AS n_records,
    count(*) FILTER (verdict = 'empty') AS n_empty,
    count(*) FILTER (verdict = 'bad_shape') AS n_bad_shape,
    count(*) FILTER (verdict = 'bad_number') AS n_bad_number,
    count(*) FILTER (verdict = 'loaded') AS n_loaded,
    sum(sales) FILTER (verdict = 'loaded') AS loaded_sales
FROM (SELECT DISTINCT file_name FROM order_line_csv)
LEFT JOIN {sql.VALIDATED_SALES_RECORDS} USING (file_name)
GROUP BY file_name"""


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the listings through CSV. Lossless, except NaN and empty strings become null."""
    listings = dataset.listings(spark, data_dir)
    folder = new_folder(spark, "export")
    csv_files.write_csv(listings, folder)
    return csv_files.read_export(spark, folder, listings.schema)


CSV_EXPORT_SQL = f"""
SELECT * REPLACE (nullif(title, '') AS title, nullif(category, '') AS category,
    nullif(final_price, '') AS final_price, nullif(seller, '') AS seller,
    nullif(description, '') AS description)
FROM {sql.nan_to_null_sql("listings")}"""
