"""Deduplicate streams, no matter how late a duplicate arrives."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, sha2, to_json, unhex
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import NumericType, StringType

from tallyhouse.analysis import listings
from tallyhouse.functions.columns import column, is_floating
from tallyhouse.jobs.listings import (
    FILL_VALUES_TABLE,
    fill_value_table,
    read_fill_values,
)
from tallyhouse.operators.cleaning import nan_to_null
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import sinks


def first_sightings(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns, treating NaN as null.

    There is no watermark, so state grows with the number of distinct rows. It stores a 32-byte
    digest per row rather than the row itself.
    """
    # Adding zero normalizes -0.0 to 0.0; the two are equal but cast to different strings.
    normalized_cols = [
        column(n) + 0 if is_floating(stream, n) else column(n) for n in stream.columns
    ]
    string_array = array(*(col.cast("string") for col in normalized_cols))
    locally_deduped_df = _drop_nearby_duplicates(nan_to_null(stream))
    hashed_df = locally_deduped_df.withColumn(
        "_digest", unhex(sha2(to_json(string_array), 256))
    )
    return hashed_df.dropDuplicates(["_digest"]).drop("_digest")


def _drop_nearby_duplicates(stream: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch to avoid the cost of hashing them.

    Unlike a batch query, a stream does no map-side deduplication before its shuffle, so all
    duplicates of a row would otherwise be sent to a single task.
    """
    groupable_cols = [
        f.name
        for f in stream.schema
        if isinstance(f.dataType, (StringType, NumericType))
    ]
    # Arrow cannot group by every type, so the remaining columns are compared as strings.
    cast_cols = {
        f"_text_{n}": column(n).cast("string")
        for n in stream.columns
        if n not in groupable_cols
    }
    df = stream.withColumns(cast_cols)
    key_indices = [df.columns.index(name) for name in (*groupable_cols, *cast_cols)]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_arrays = {str(index): batch[index] for index in key_indices}
            indexed = pa.table({**key_arrays, "row": np.arange(len(batch))})
            first_rows = indexed.group_by(
                list(key_arrays), use_threads=False
            ).aggregate([("row", "min")])
            yield batch.take(np.sort(first_rows["row_min"].to_numpy()))

    return df.mapInArrow(deduplicate_batches, df.schema).drop(*cast_cols)


def start_distinct_lines(
    lines: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate sales lines, ignoring ``loaded_at``, and append them to a table."""
    return sinks.start_appending(
        first_sightings(lines.drop("loaded_at")), path, interval
    )


def start_cleaning_listings(
    stream: DataFrame,
    history_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Clean and deduplicate incoming listings and append them to the warehouse folder ``name``.

    The first run computes fill values from ``history_df`` and persists them. Later runs reuse
    them; otherwise the same listing could be imputed differently and escape deduplication.
    """
    if not warehouse.has_table(FILL_VALUES_TABLE):
        warehouse.replace(FILL_VALUES_TABLE, fill_value_table(history_df))
    cleaned_df = listings.clean(
        stream, read_fill_values(warehouse), deduplicate=first_sightings
    )
    return sinks.start_appending(cleaned_df, warehouse.path(name), interval)
