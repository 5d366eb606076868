"""Runs vectorised Python on blocks of rows, so that task memory does not grow with input size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Target amount of text per block. Texts are never split, so a long one produces a larger block.
BLOCK_BYTES = 512 * 1024

T = TypeVar("T")


def with_computed_columns(
    df: DataFrame, source: Column, compute: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each block of ``source``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block_slice in _iter_block_slices(batch):
                yield _build_record_batch(
                    compute(batch[block_slice]), arrow_schema
                ).to_struct_array()

    # Wrap the UDF in a generator so that filtering on an output column does not evaluate it twice.
    return df.drop(*spark_schema.names).select("*", inline(array(compute_udf(source))))


def map_blocks(
    df: DataFrame,
    process: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``process`` to the blocks of each partition and return the columns it yields."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[rows]
            for batch in batches
            for rows in _iter_block_slices(batch[sized_by])
        )
        for columns in process(blocks):
            yield _build_record_batch(columns, arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def cache_per_worker(spark: SparkSession, build: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for use in tasks that calls ``build`` once per Python worker and caches it."""
    # A worker reuses a broadcast value across the tasks of a stage.
    cache = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(build)})

    def get_or_build() -> T:
        if "built" not in cache.value:
            cache.value["built"] = cloudpickle.loads(cache.value["recipe"])()
        return cache.value["built"]

    return get_or_build


def concat_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate non-null string or binary values, returning the bytes and the value offsets."""
    if not len(values):
        return b"", np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def pack_uint32_slices(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of ``values`` into one binary value of little-endian uint32s."""
    byte_offsets = 4 * offsets.astype(np.int64)
    data = np.ascontiguousarray(values, "<u4")
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive slice, followed by the end of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Concatenate integer ranges that begin at ``starts`` and are delimited by ``offsets``."""
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], np.diff(offsets))


def offsets_to_slice_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the slice that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_slices(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each slice of ``values``. An empty slice sums to zero."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def _iter_block_slices(values: pa.Array) -> Iterator[slice]:
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    _, starts = np.unique(
        lengths_to_offsets(sizes)[:-1] // BLOCK_BYTES, return_index=True
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(values)])
    )


def _build_record_batch(columns: Sequence, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
