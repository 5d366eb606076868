"""Discovery of exact and approximate functional dependencies between columns.

Columns are indexed by ascending estimated size of their distinct values. For each column, rows are
hash-partitioned into blocks by its value, together with the lower-indexed columns. A block then
contains all rows for its values, so value pairs are counted locally without another shuffle. Rows
with a hot value are salted across all blocks instead, and only their pair counts are merged later.
Rows that are identical in the included columns are pre-aggregated into one row with a count.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnull,
    lit,
    octet_length,
    pmod,
    posexplode,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.columns import column
from tallyhouse.operators.skew import row_salt_hash

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate bytes a task holds in memory. A value is hot if its rows exceed a quarter of this.
BLOCK_BYTES = 64 * 1024**2

_SAMPLED_SHARE = 0.01
_BYTES_PER_FIELD = 4

# Schema of the partial counts. A record with a ``key`` counts rows with that determinant value,
# either for one dependent ``value`` or, if ``n_commonest`` is set, across several. A record with
# a null key holds the totals for determinant values that are already fully aggregated.
_TOTALS = ["n_rows", "n_keys", "n_conflicting", "n_violations"]
_TALLY = {
    **dict.fromkeys(["key", "value"], "binary"),
    **dict.fromkeys(["determinant", "dependent", "n_commonest", *_TOTALS], "long"),
}
_BYTES_PER_TALLY = 8 * len(_TALLY)

_PARCEL = {
    "block": "long",
    "is_hot": "boolean",
    "width": "long",
    "cells": "binary",
    "counts": "array<int>",
}


def column_dependencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``(determinant, dependent)`` pair among two or more text columns.

    Rows with a null determinant are ignored, while a null dependent counts as a value. Of the
    ``n_keys`` determinant values, ``n_conflicting`` map to multiple dependent values.
    ``n_violations`` is the minimum number of the ``n_rows`` rows to remove for the dependency to
    hold, and ``strength`` is the fraction of rows that would remain.

    All counts are exact and computed in one scan. A preceding sampling pass estimates sizes and
    detects hot values, which affects only the partitioning.
    """
    binary_cols = [column(name).cast("string").cast("binary") for name in columns]
    profiles = _profile_columns(
        df.select(F.array(*binary_cols).alias("values")), len(columns)
    )
    ordered = df.select(
        *(binary_cols[p.position].alias(f"_{i}") for i, p in enumerate(profiles))
    )
    schema = ", ".join(f"{name} {data_type}" for name, data_type in _TALLY.items())
    partial_counts = _partition_into_blocks(ordered, profiles).mapInArrow(
        _count_block, schema
    )

    # Zero counts ensure that every column pair appears in the output, even for empty input.
    zero_counts = (
        df.sparkSession.range(0, len(columns), numPartitions=1)
        .toDF("determinant")
        .withColumn("dependent", explode(lit(list(range(len(columns))))))
        .filter(col("determinant") != col("dependent"))
        .withColumns({name: lit(0) for name in _TOTALS})
    )
    names = [columns[profile.position] for profile in profiles]
    salted_indices = [
        col_index for col_index, profile in enumerate(profiles) if profile.hot
    ]
    return _aggregate_counts(
        partial_counts.unionByName(zero_counts, True), names, salted_indices
    )


def _profile_columns(rows: DataFrame, width: int) -> list[Row]:
    """Return each column's position and hot value hashes, with the estimated table size.

    Profiles are sorted by ascending estimated size of the column's distinct values.
    """
    # Each distinct value sent to a block costs its own bytes plus one partial count in the output.
    value_bytes = zeroifnull(octet_length("value")) + _BYTES_PER_TALLY
    row_bytes = aggregate(
        "values",
        lit(_BYTES_PER_FIELD * width),
        lambda acc, x: acc + zeroifnull(octet_length(x)),
    )
    hot_hash = when(col("n_bytes") > BLOCK_BYTES / 4, col("hash"))
    profiles = (
        rows.sample(_SAMPLED_SHARE, seed=0)
        .withColumn("n_bytes", row_bytes / _SAMPLED_SHARE)
        .select("n_bytes", posexplode("values").alias("position", "value"))
        .groupBy("position", xxhash64("value").alias("hash"))
        .agg(F.sum("n_bytes").alias("n_bytes"), F.max(value_bytes).alias("variety"))
        .groupBy("position")
        .agg(
            *(F.sum(c).alias(c) for c in ("n_bytes", "variety")),
            collect_list(hot_hash).alias("hot"),
        )
        .collect()
    )
    default_profiles = [
        Row(position=position, n_bytes=0, hot=[]) for position in range(width)
    ]
    return (
        sorted(profiles, key=lambda profile: (profile.variety, profile.position))
        or default_profiles
    )


def _partition_into_blocks(ordered: DataFrame, profiles: list[Row]) -> DataFrame:
    """Repartition the rows into one partition per block.

    Rows are packed into compressed chunks because each is shuffled multiple times.
    """
    width = len(profiles)
    block_offset = 0
    bucket_cols = {}
    for col_index, profile in enumerate(profiles[1:], 1):
        n_blocks = max(
            math.ceil(profile.n_bytes * (col_index + 1) / width / BLOCK_BYTES), 1
        )
        value_hash = xxhash64(f"_{col_index}")
        is_hot = value_hash.isin(profile.hot)
        block = block_offset + pmod(
            when(is_hot, col("spread")).otherwise(value_hash), n_blocks
        )
        bucket_cols[f"place_{col_index}"] = 2 * block.cast("int") + is_hot.cast("int")
        block_offset += n_blocks

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _coalesce_batches(batches):
            arrays = [
                array
                for chunked_array in rows.columns[:width]
                for array in chunked_array.chunks
            ]
            dictionary, codes = _dictionary_encode(pa.concat_arrays(arrays))
            codes = codes.reshape(width, -1)
            for col_index, (row_indices, counts) in enumerate(
                _distinct_prefix_rows(codes), 1
            ):
                buckets = rows[f"place_{col_index}"].to_numpy()[row_indices]
                yield _pack_chunks(
                    dictionary, codes[: col_index + 1], row_indices, counts, buckets
                )

    return (
        ordered.withColumn("spread", row_salt_hash(ordered))
        .withColumns(bucket_cols)
        .mapInArrow(
            pack_batches,
            ", ".join(f"{name} {data_type}" for name, data_type in _PARCEL.items()),
        )
        .repartitionById(block_offset, col("block").cast("int"))
    )


def _aggregate_counts(
    partial_counts: DataFrame, columns: list[str], salted_indices: list[int]
) -> DataFrame:
    """Merge the partial counts into one row per column pair.

    ``salted_indices`` lists the columns that have hot values.
    """
    pair_cols = ["determinant", "dependent"]
    names = lit(columns)
    totals = [F.sum(name).alias(name) for name in _TOTALS]
    by_value = (
        # Partial counts are unique within a block, so a map-side combine would not help here.
        partial_counts.repartition(*pair_cols, "key", "value")
        .groupBy(*pair_cols, "key", "value", isnull("n_commonest"))
        .agg(*totals, F.max("n_commonest").alias("n_commonest"))
    )
    by_key = (
        # Only salted rows can still leave multiple records per key, which need another shuffle.
        _collapse_complete_keys(
            by_value, is_whole=~greatest(*pair_cols).isin(salted_indices)
        )
        .groupBy(*pair_cols, "key")
        .agg(*totals, F.max(coalesce("n_commonest", "n_rows")).alias("n_commonest"))
    )
    return (
        _collapse_complete_keys(by_key, is_whole=lit(True))
        .groupBy(*pair_cols)
        .agg(*totals)
        .withColumn(
            "strength", try_divide(col("n_rows") - col("n_violations"), "n_rows")
        )
        .withColumns({name: names[col(name).cast("int")] for name in pair_cols})
    )


def _collapse_complete_keys(partial_counts: DataFrame, is_whole: Column) -> DataFrame:
    """Convert partial counts that cover all rows of their key into additive totals."""
    n_violations = col("n_rows") - col("n_commonest")
    totals = {
        "key": None,
        "n_keys": 1,
        "n_conflicting": (n_violations > 0).cast("long"),
        "n_violations": n_violations,
    }
    should_collapse = is_whole & col("key").isNotNull()
    return partial_counts.withColumns(
        {
            name: when(should_collapse, value).otherwise(col(name))
            for name, value in totals.items()
        }
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered, n_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= BLOCK_BYTES:
            yield pa.Table.from_batches(buffered)
            buffered, n_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def _distinct_prefix_rows(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and counts of the distinct rows for each prefix of two or more columns.

    Rows are sorted lexicographically from the first column, which improves compression.
    """
    ranks = codes[0].astype(np.int64)
    n_codes = int(codes.max()) + 1
    for column_codes in codes[1:]:
        _, rows, ranks, counts = np.unique(
            ranks * n_codes + column_codes,
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )
        yield rows, counts.astype(np.int32)


def _pack_chunks(
    dictionary: pa.Array,
    codes: np.ndarray,
    rows: np.ndarray,
    counts: np.ndarray,
    buckets: np.ndarray,
) -> pa.RecordBatch:
    """Serialise the selected rows into one compressed chunk per bucket.

    ``codes`` holds indices into ``dictionary``, column by column. ``rows`` gives the row indices
    to include, and ``counts`` and ``buckets`` have one entry for each of them.
    """
    sort_order = np.argsort(buckets, kind="stable")
    chunks = []
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for selection in np.split(
        sort_order, np.flatnonzero(np.diff(buckets[sort_order])) + 1
    ):
        used_codes, indices = _dictionary_encode(
            pa.array(codes.take(rows[selection], axis=1).ravel())
        )
        indices = indices.astype(np.min_scalar_type(len(used_codes)))
        cells = pa.table(
            {
                "cells": pa.DictionaryArray.from_arrays(
                    indices, dictionary.take(used_codes)
                )
            }
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, cells.schema, options=options) as writer:
            writer.write(cells)
        block, is_hot = divmod(int(buckets[selection[0]]), 2)
        payload = sink.getvalue().to_pybytes()
        chunks.append((block, bool(is_hot), len(codes), payload, counts[selection]))
    return pa.record_batch(dict(zip(_PARCEL, zip(*chunks))))


def _unpack_chunks(
    chunks: list[pa.StructScalar],
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Deserialise chunks into a merged dictionary, the rows' indices into it, and their counts."""
    arrays = [
        pa.ipc.open_stream(chunk["cells"].as_py()).read_next_batch()[0]
        for chunk in chunks
    ]
    dictionary, codes = _dictionary_encode(
        pa.concat_arrays([array.dictionary for array in arrays])
    )
    code_maps = np.split(codes, np.cumsum([len(array.dictionary) for array in arrays]))
    cells = [
        code_map[array.indices.to_numpy()] for code_map, array in zip(code_maps, arrays)
    ]
    width = chunks[0]["width"].as_py()
    counts = np.concatenate([chunk["counts"].values.to_numpy() for chunk in chunks])
    return (
        dictionary,
        np.hstack([chunk_cells.reshape(width, -1) for chunk_cells in cells]),
        counts,
    )


def _count_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = [chunk for batch in batches for chunk in batch.to_struct_array()]
    for is_hot in (False, True):
        if matching_chunks := [
            chunk for chunk in chunks if chunk["is_hot"].as_py() == is_hot
        ]:
            yield from _count_column_pairs(*_unpack_chunks(matching_chunks), is_hot)


def _count_column_pairs(
    dictionary: pa.Array, codes: np.ndarray, counts: np.ndarray, is_hot: bool
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts for the last column paired with each other column, in both directions."""

    def encode_column(col_index: int) -> tuple[pa.Array, np.ndarray]:
        used_codes, indices = _dictionary_encode(pa.array(codes[col_index]))
        return dictionary.take(used_codes), indices.astype(np.int64)

    last_col = len(codes) - 1
    keys, key_codes = encode_column(last_col)
    for other_col in range(last_col):
        values, value_codes = encode_column(other_col)
        pairs, pair_indices = np.unique(
            key_codes * len(values) + value_codes, return_inverse=True
        )
        pair_counts = np.bincount(pair_indices, weights=counts).astype(np.int64)
        key_indices, value_indices = np.divmod(pairs, len(values))
        if is_hot:
            key = keys.take(key_indices)
            value = values.take(value_indices)
            yield _build_counts_batch(
                last_col, other_col, pair_counts, key=key, value=value
            ).filter(key.is_valid())
            yield _build_counts_batch(
                other_col, last_col, pair_counts, key=value, value=key
            ).filter(value.is_valid())
            continue
        _, n_rows, mode_counts = _aggregate_by_value(keys, key_indices, pair_counts)
        yield _build_counts_batch(
            last_col,
            other_col,
            [n_rows.sum()],
            n_keys=[len(n_rows)],
            n_conflicting=[np.count_nonzero(mode_counts < n_rows)],
            n_violations=[(n_rows - mode_counts).sum()],
        )
        value, n_rows, mode_counts = _aggregate_by_value(
            values, value_indices, pair_counts
        )
        yield _build_counts_batch(
            other_col, last_col, n_rows, key=value, n_commonest=mode_counts
        )


def _dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct values, including null, and each value's index into it."""
    encoded = values.dictionary_encode(null_encoding="encode")
    return encoded.dictionary, encoded.indices.to_numpy()


def _aggregate_by_value(
    values: pa.Array, indices: np.ndarray, counts: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the non-null values with the sum and maximum of ``counts``, grouped by ``indices``."""
    sums, max_counts = np.zeros((2, len(values)), np.int64)
    np.add.at(sums, indices, counts)
    np.maximum.at(max_counts, indices, counts)
    is_valid = values.is_valid().to_numpy(zero_copy_only=False)
    return values.drop_null(), sums[is_valid], max_counts[is_valid]


def _build_counts_batch(
    determinant: int, dependent: int, n_rows: Sequence[int], **extra_cols
) -> pa.RecordBatch:
    size = len(n_rows)
    arrow_types = {"binary": pa.binary(), "long": pa.int64()}
    pair_cols = {
        "determinant": np.full(size, determinant),
        "dependent": np.full(size, dependent),
    }
    null_cols = {
        name: pa.nulls(size, arrow_types[data_type])
        for name, data_type in _TALLY.items()
    }
    return pa.record_batch({**null_cols, **pair_cols, "n_rows": n_rows, **extra_cols})
