"""Delivery archive: tables that store every raw CSV record with its source file and position."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    floor,
    format_string,
    lag,
    length,
    lit,
    md5,
    regexp_extract,
    replace,
    struct,
    substring,
    translate,
    url_decode,
    url_encode,
    when,
)

from tallyhouse.session import fixed_partitions
from tallyhouse.sources import dataset
from tallyhouse.sources.csv_format import (
    FIELD,
    LISTING_FILES,
    SALES_FILES,
    CsvLayout,
    charset,
    record_pattern,
)
from tallyhouse.sources.csv_records import ORIGIN_TYPE
from tallyhouse.sources.scratch import new_folder

LISTINGS, SALES = "listing_csv", "order_line_csv"
LAYOUTS = {LISTINGS: LISTING_FILES, SALES: SALES_FILES}

MAX_RECORDS_PER_FILE = 100_000

# A restored file's partition directory encodes its source file and first and last record numbers.
_CHUNK_DIR_PATTERN = r"/delivered=([^/@]*)@(\d+)-(\d+)/[^/]*\z"
_MAX_NAME_LENGTH = 200


def as_records(archive_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Convert a batch or streaming archive of text or raw bytes to a records DataFrame."""
    if "record_bytes" in archive_df.columns:
        record = decode("record_bytes", charset(layout.encoding))
    else:
        record = col("record_text")
    return archive_df.select("file_name", "record_no", record.alias("record"))


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the records of the named archive table in ``data_dir``."""
    return as_records(dataset.read_table(spark, data_dir, name), LAYOUTS[name])


def restore(
    spark: SparkSession, data_dir: str, name: str, path: str | None = None
) -> str:
    """Run :func:`restore_files` on a whole archive; return the output path (scratch by default)."""
    path = path or new_folder(spark, name)
    restore_files(read(spark, data_dir, name), path, LAYOUTS[name])
    return path


def restore_files(
    records_df: DataFrame,
    path: str,
    layout: CsvLayout,
    records_per_file: int = MAX_RECORDS_PER_FILE,
) -> None:
    """Write archived records back to CSV files in a new directory for reprocessing.

    Each delivery's bytes, record order and header are preserved; a malformed or missing header is
    replaced with the layout's. Large deliveries are split into several files, and a malformed
    record that could merge with an adjacent one is written to its own file. Use :func:`origin_of`
    to trace a restored file to its source.
    """
    record_no = col("record_no")
    record = col("record")
    body_df = records_df.filter(record_no > 0).withColumn(
        "part", floor((record_no - 1) / records_per_file)
    )
    is_well_formed = record.rlike(rf"\A{record_pattern(len(layout.schema))}\z")
    headers_df = records_df.filter((record_no == 0) & is_well_formed)
    headers_df = headers_df.join(
        body_df.select("file_name", "part").distinct(), "file_name"
    )

    could_close_quotes = concat(lit('"'), record).rlike(rf"\A{FIELD}(?:,{FIELD})*+\z")
    needs_own_file = (
        record.contains("\n") | (record.contains('"') & could_close_quotes)
    ) & ~is_well_formed
    part_window = Window.partitionBy("file_name", "part").orderBy("record_no")
    follows_boundary = lag(col("is_risky") | (record_no == 0), default=True).over(
        part_window
    )
    chunked_df = (
        body_df.unionByName(headers_df)
        .repartition(fixed_partitions(records_df.sparkSession), "file_name", "part")
        .withColumn("is_risky", needs_own_file)
        .withColumn("header", F.first(when(record_no == 0, record)).over(part_window))
        .withColumn("opens", col("is_risky") | follows_boundary)
        .withColumn("first", F.max(when(col("opens"), record_no)).over(part_window))
        .filter(record_no > 0)
        .withColumn(
            "last",
            F.max(record_no).over(Window.partitionBy("file_name", "part", "first")),
        )
    )

    header = when(col("opens"), coalesce("header", lit(",".join(layout.schema.names))))
    # The text sink writes a string's bytes unchanged, regardless of their encoding.
    encoded = encode(concat_ws("\n", header, record), charset(layout.encoding)).cast(
        "string"
    )
    chunk_dir = format_string(
        "%s@%d-%d", _encode_folder_name(col("file_name")), "first", "last"
    )
    output_df = chunked_df.withColumn("delivered", chunk_dir).sortWithinPartitions(
        "delivered", "record_no"
    )
    output_df.select("delivered", encoded).write.partitionBy("delivered").text(path)


def origin_of(path: Column) -> Column:
    """Parse a restored file's path into its source name and record range, ``(name, first, last)``.

    Returns null for any other path.
    """
    name, first, last = (
        regexp_extract(path, _CHUNK_DIR_PATTERN, group) for group in (1, 2, 3)
    )
    origin = struct(url_decode(translate(name, "~", "%")), first, last)
    return when(path.rlike(_CHUNK_DIR_PATTERN), origin.cast(ORIGIN_TYPE))


def _encode_folder_name(name: Column) -> Column:
    """URL-encode a name, using ``~`` instead of ``%`` so that Spark does not escape it again.

    A name too long for a directory is truncated and suffixed with its MD5 digest.
    """
    truncated = concat(substring(name, 1, 12), lit("..."), md5(name))
    safe_name = when(length(url_encode(name)) <= _MAX_NAME_LENGTH, name).otherwise(
        truncated
    )
    return translate(replace(url_encode(safe_name), lit("*"), lit("%2A")), "%", "~")
