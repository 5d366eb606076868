"""Corpus table access and the column expressions shared by all corpus operators."""

import posixpath
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from tallyhouse.session import defaulting_to
from tallyhouse.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table from ``data_dir``."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def sanitize_text(name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def build_row_key() -> Column:
    """Build a non-null key for joining results back, which distinguishes texts that share an id."""
    return struct("doc_id", xxhash64(sanitize_text()).alias("text_hash"))


def lower_ascii(text: Column) -> Column:
    """Lowercase only the ASCII letters in ``text``."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def nest_original_row(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting the row in ``original`` to avoid name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("original"))


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its shuffle files."""
    with defaulting_to(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)
