"""Joins and running totals that handle data skew, where one key holds a large share of rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, NumericType

from tallyhouse.functions.columns import column
from tallyhouse.session import broadcast_threshold, fixed_partitions, shuffle_partitions
from tallyhouse.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    checkpoint_sample,
)

# Keys with fewer rows than this are not worth splitting, regardless of their share.
MIN_HOT_ROWS = 25_000

# Expected number of sampled rows for the smallest hot key. Determines the sampling fraction.
_SIGHTINGS_OF_HOT_KEY = 250

# Salt buckets are much smaller than a partition, so that hashing distributes them evenly.
_PARTS_PER_PARTITION = 16

# Estimated size of a field in a broadcast table, excluding variable-length data.
_BYTES_PER_FIELD = 16

# Sampling fraction for finding the most frequent keys, and the share of the broadcast threshold
# that their rows may fill, leaving headroom for long values.
_SHARE_TO_RANK_KEYS = 0.1
_BROADCAST_FILL = 0.9

# Maximum number of 64-bit cells in a Bloom filter. Saturation only adds false positives.
MAX_FILTER_CELLS = 2**20
_KEYS_PER_CELL = 2

# Offsets of the 6-bit fields in a key's hash that select which bits to set within a cell.
_BIT_FIELDS = (40, 46, 52, 58)


def hot_key_shares(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Return a mapping from each hot key's ``xxhash64`` to its estimated share of all rows.

    A key is hot if it has more than half the rows of an average shuffle partition, so there are at
    most two per shuffle partition regardless of table size. Estimates are sufficient because they
    only affect how work is distributed, never the results.
    """
    fraction = min(_SIGHTINGS_OF_HOT_KEY / MIN_HOT_ROWS, 1.0)
    hashes = df.select(xxhash64(*keys).alias("key_hash")).sample(fraction, seed=0)
    counts = hashes.groupBy("key_hash").count()
    share = col("count") / counts.agg(F.sum("count")).scalar()
    is_large = col("count") > MIN_HOT_ROWS * fraction
    is_hot = is_large & (share > 0.5 / shuffle_partitions(df.sparkSession))
    return dict(counts.filter(is_hot).select("key_hash", share).collect())


def sample_keys(
    df: DataFrame, keys: Sequence[Column | str], *aggregates: Column
) -> tuple[DataFrame, list]:
    """Checkpoint a sample that multiple joins can reuse to find the frequent keys of ``df``.

    Also return the numeric ``aggregates``, computed over all rows in the same pass.
    """
    return checkpoint_sample(df, _SHARE_TO_RANK_KEYS, keys, *aggregates)


def upsample_keys(sample: DataFrame) -> DataFrame:
    """Replicate :func:`sample_keys` rows so frequent keys approximate their full-table counts."""
    copies = lit(list(range(round(1 / _SHARE_TO_RANK_KEYS))))
    return sample.withColumn("_copy", explode(copies)).drop("_copy")


def row_salt_hash(df: DataFrame) -> Column:
    """Return a row hash for salting hot keys that is deterministic across task retries.

    The partition ID is included so that exact duplicates are distributed too. Nested columns are
    excluded because Spark cannot hash all nested types.
    """
    atomic_cols = [
        column(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    return F.hash(spark_partition_id(), *atomic_cols)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named key columns, treating nulls as equal like ``groupBy`` does.

    The result has the columns of ``left``, followed by the non-key columns of ``right``.
    """
    renamed = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in renamed.items()
    ]
    return left.join(right.withColumnsRenamed(renamed), conditions, how).drop(
        *renamed.values()
    )


class Lookup:
    """A lookup table with one row per key, checkpointed and sized once for joins to larger tables.

    It is broadcast if its measured size is within the session's broadcast threshold. Otherwise a
    shuffle join is used, with hot keys salted across multiple partitions.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self.keys = list(keys)
        sizes = [
            zeroifnull(F.sum(_estimate_row_bytes(rows, names)))
            for names in (rows.columns, keys)
        ]
        self.rows, (self._n_bytes, self._n_key_bytes) = checkpoint_with_metrics(
            rows, *sizes
        )

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self._n_bytes == 0

    def broadcasts(self, how: str = "inner") -> bool:
        """Return whether this join type is broadcast. Semi and anti joins need only the keys."""
        n_bytes = self._n_key_bytes if how in ("semi", "anti") else self._n_bytes
        return n_bytes <= broadcast_threshold(self.rows.sparkSession)

    def join(
        self,
        facts: DataFrame,
        how: str = "inner",
        renamed: Mapping[str, str] | None = None,
        keys_like: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``facts`` to this table using null-safe key equality.

        ``how`` is inner, left, semi or anti. ``renamed`` renames this table's columns before the
        join. Hot key detection scans ``facts``; pass a cheaper table with the same key columns as
        ``keys_like`` to scan that instead.
        """
        renamed = renamed or {}
        lookup_df = self.rows.toDF(
            *(renamed.get(name, name) for name in self.rows.columns)
        )
        keys = [renamed.get(key, key) for key in self.keys]
        if self.broadcasts(how):
            return null_safe_join(facts, broadcast(lookup_df), keys, how)

        # Force a sort-merge join: Spark's estimate might pick a broadcast despite the measured size.
        lookup_df = lookup_df.hint("merge")
        shares = hot_key_shares(facts if keys_like is None else keys_like, keys)
        if not shares:
            return null_safe_join(facts, lookup_df, keys, how)

        n_salts = _salt_count(
            xxhash64(*keys), shares, shuffle_partitions(facts.sparkSession)
        )
        return null_safe_join(
            facts.withColumn("_salt", pmod(row_salt_hash(facts), n_salts)),
            lookup_df.withColumn("_salt", explode(sequence(lit(0), n_salts - 1))),
            [*keys, "_salt"],
            how,
        ).drop("_salt")

    def join_after(
        self,
        facts: DataFrame,
        apply_joins: Callable[[DataFrame], DataFrame],
        sample: DataFrame | None = None,
    ) -> DataFrame:
        """Inner join to ``apply_joins(facts)``, which must preserve all of its input columns.

        If this table is too large to broadcast, as many of its most frequently used rows as fit are
        still broadcast. Only facts with other keys are shuffled, before ``apply_joins`` widens
        them. Pass a ``sample`` from :func:`sample_keys` to skip the scan for frequent keys.
        """
        if self.broadcasts():
            return self.join(apply_joins(facts))
        if sample is None:
            sample, _ = sample_keys(facts, self.keys)
        common_lookup = self._commonest(sample)
        if common_lookup is None:
            return self.join(apply_joins(facts), keys_like=upsample_keys(sample))
        common_facts, rare_facts = common_lookup.split(facts)
        matched = self.join(
            rare_facts, keys_like=upsample_keys(common_lookup.join(sample, "anti"))
        )
        joined = apply_joins(
            matched.unionByName(common_facts, allowMissingColumns=True)
        )
        aliases = {
            name: f"_common_{name}"
            for name in self.rows.columns
            if name not in self.keys
        }
        coalesced = {
            name: coalesce(column(name), column(alias))
            for name, alias in aliases.items()
        }
        return (
            common_lookup.join(joined, "left", aliases)
            .withColumns(coalesced)
            .drop(*aliases.values())
        )

    def split(self, facts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``facts`` into matched and unmatched rows, by whether their key is in this table.

        If the keys are too large to broadcast, a Bloom filter is broadcast instead, and only the
        rows that pass it are shuffled for an exact match. ``facts`` is read more than once, and its
        key columns must have the same types as this table's.
        """
        if self.broadcasts("semi") or broadcast_threshold(facts.sparkSession) < 0:
            return self.join(facts, "semi"), self.join(facts, "anti")

        n_cells = min(self.rows.count() // _KEYS_PER_CELL + 1, MAX_FILTER_CELLS)
        cell, mask = _bloom_filter_position(self.keys, n_cells)
        bloom_filter = self.rows.groupBy(cell.alias("_cell")).agg(
            bit_or(mask).alias("_bits")
        )
        probed = facts.join(
            broadcast(checkpoint(bloom_filter)), cell == col("_cell"), "left"
        )
        may_match = mask.bitwiseAND(zeroifnull("_bits")) == mask
        candidates, unmatched = (
            probed.filter(cond).drop("_cell", "_bits")
            for cond in (may_match, ~may_match)
        )
        return self.join(candidates, "semi"), unmatched.unionByName(
            self.join(candidates, "anti")
        )

    def _commonest(self, sample: DataFrame) -> Lookup | None:
        """Return a broadcastable lookup of the most frequent keys in ``sample``, or ``None``."""
        threshold = broadcast_threshold(sample.sparkSession)
        if threshold < 0:
            return None
        max_rows = int(_BROADCAST_FILL * threshold * self.rows.count() / self._n_bytes)
        top_keys = (
            sample.groupBy(*self.keys).count().orderBy(desc("count")).limit(max_rows)
        )
        lookup = Lookup(
            null_safe_join(self.rows, broadcast(top_keys), self.keys, "semi"), self.keys
        )
        return lookup if lookup.broadcasts() and not lookup.is_empty else None


def _bloom_filter_position(keys: Sequence[str], n_cells: int) -> tuple[Column, Column]:
    """Return the Bloom filter cell index and bit mask for a row's key."""
    key_hash = xxhash64(*keys)
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in _BIT_FIELDS
    )
    bits = (call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions)
    return pmod(key_hash, n_cells), reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def _salt_count(
    key_hash: Column, shares: dict[int, float], n_partitions: int
) -> Column:
    """Return the number of salts for a row's key: proportional to its share if hot, otherwise 1."""
    counts = [
        math.ceil(share * n_partitions * _PARTS_PER_PARTITION)
        for share in shares.values()
    ]
    counts_by_hash = map_from_arrays(lit(list(shares)), lit(counts))
    return when(key_hash.isin(list(shares)), counts_by_hash[key_hash]).otherwise(1)


def _estimate_row_bytes(df: DataFrame, names: Sequence[str]) -> Column:
    """Estimate the in-memory size of the named columns, in bytes per row."""
    variable_sizes = [
        zeroifnull(octet_length(column(name).cast("string")))
        for name in names
        if not isinstance(df.schema[name].dataType, NumericType)
    ]
    return sum(variable_sizes, lit(_BYTES_PER_FIELD * len(names)).cast("long"))


def running_total(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], value: Column, name: str
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row.

    Non-skewed groups use a regular window. A hot group would send all its rows to one task, so it
    is range-partitioned by ``order``, and each range is summed separately and offset by the totals
    of the preceding ranges. ``df`` is read more than once; checkpoint it first if it is expensive
    to compute.
    """
    hot_key_hashes = list(hot_key_shares(df, by))
    if not hot_key_hashes:
        return df.withColumn(name, _cumulative_sum(value, by, order))
    is_hot = xxhash64(*by).isin(hot_key_hashes)
    non_hot_df = df.filter(~is_hot).withColumn(name, _cumulative_sum(value, by, order))
    return non_hot_df.unionByName(
        _range_partitioned_running_total(df.filter(is_hot), by, order, value, name)
    )


def _range_partitioned_running_total(
    hot_df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    value: Column,
    name: str,
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to give both branches below the same partitioning.
    partitioned = checkpoint(
        hot_df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(
            4 * fixed_partitions(hot_df.sparkSession), *by, *order, "_origin"
        )
        .withColumn("_range", spark_partition_id())
        .drop("_origin")
    )
    range_keys = [*by, "_range"]
    # Safe to broadcast: one row per range and hot key, at most six per shuffle partition.
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(F.sum(value).alias("_weight"))
        .withColumn("_through", _cumulative_sum(col("_weight"), by, [col("_range")]))
        .select(*range_keys, (col("_through") - col("_weight")).alias("_offset"))
    )
    return (
        null_safe_join(partitioned, broadcast(offsets), range_keys)
        .withColumn(name, col("_offset") + _cumulative_sum(value, range_keys, order))
        .drop("_range", "_offset")
    )


def _cumulative_sum(
    value: Column, by: Sequence[str], order: Sequence[Column]
) -> Column:
    window = Window.partitionBy(*by).orderBy(*order)
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
