"""Computes connected components from candidate groups, using exact Jaccard similarity for edges.

A group may contain a third of the corpus, so its pairs are never enumerated. Each group is
partitioned into cells of bounded size, and each cell emits only the edges of a spanning forest. A
large group is randomly partitioned twice, which usually connects it. Members that remain in
different components are then compared tile by tile, so no edge that affects the result is missed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations, count, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.blocks import lengths_to_offsets, map_blocks, offsets_to_slice_ids
from tallyhouse.llm.corpus import store
from tallyhouse.llm.segments import SimilarityScheme
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import Lookup

# Target number of shingles per cell. A fixed overhead per set also bounds the number of pairs.
CELL_WEIGHT = 250_000
_WEIGHT_OF_A_SET = 1_000


def find_similarity_components(
    members: DataFrame, texts: DataFrame, scheme: SimilarityScheme
) -> DataFrame:
    """Return ``(node, group_id)`` for every node that is similar to at least one other node.

    ``members`` has columns ``(group, node, size, probes, typicality)`` and ``texts`` has
    ``(node, text)``. For any similar pair, each node must probe a group that contains the other.
    The member with the highest typicality is the group's hub; this is only an optimization.
    """
    members = store(members.withColumn("weight", col("size") + _WEIGHT_OF_A_SET))
    group_stats = members.groupBy("group").agg(
        _compute_cell_count(col("weight")).alias("n_cells"),
        max_by("node", "typicality").alias("hub"),
    )
    large_groups = Lookup(group_stats.filter(col("n_cells") > 1), ["group"])

    cells = _assign_random_cells(large_groups.join(members, "left").join(texts, "node"))
    components = connected_components(
        _links(cells.withColumn("label", col("node")), scheme)
    )
    if large_groups.is_empty:
        return components

    components = store(components)
    large_group_members = large_groups.join(members, "semi")
    labelled_members = (
        large_group_members.join(components, "node", "left")
        .join(
            _find_outlier_sets(texts.join(large_group_members, "node", "semi"), scheme),
            "node",
            "left",
        )
        .withColumn("label", coalesce("group_id", "node"))
        .withColumn("probes", col("probes") & col("n_own").isNull())
    )
    remaining_edges = store(
        _links(_tile_comparisons(store(labelled_members), texts), scheme)
    )
    if remaining_edges.isEmpty():
        return components
    return connected_components(remaining_edges.union(components))


def count_similar_neighbors(
    members: DataFrame, texts: DataFrame, scheme: SimilarityScheme
) -> DataFrame:
    """Return ``(node, n_partners)``, the sum of ``n_copies`` over each node's similar neighbors.

    ``members`` has columns ``(group_id, node, size, n_copies)``, where each group is a complete
    component. Groups are hash-partitioned into stripes, and each pair of stripes is compared in
    one cell, which emits a partial sum per member.
    """
    n_stripes = _compute_cell_count(col("size") + _WEIGHT_OF_A_SET).alias("n_stripes")
    cells = (
        Lookup(members.groupBy("group_id").agg(n_stripes), ["group_id"])
        .join(members)
        .join(texts, "node")
        .withColumn("stripe", pmod(xxhash64("node"), "n_stripes"))
        .withColumn("other", explode(sequence(lit(0), col("n_stripes") - 1)))
        .withColumns(
            {"low": least("stripe", "other"), "high": greatest("stripe", "other")}
        )
    )

    def count_cell_neighbors(cell: pa.Table) -> pa.Table:
        bitsets = _build_shingle_bitsets(cell["text"].to_pylist(), scheme.width)
        sizes = [bits.bit_count() for bits in bitsets]
        n_copies = cell["n_copies"].to_pylist()
        low_rows, high_rows = (
            np.flatnonzero(cell["stripe"].to_numpy() == cell[side].to_numpy()).tolist()
            for side in ("low", "high")
        )
        counts = [0] * len(bitsets)
        for a, b in (
            combinations(low_rows, 2)
            if low_rows == high_rows
            else product(low_rows, high_rows)
        ):
            if scheme.is_similar(
                (bitsets[a] & bitsets[b]).bit_count(), sizes[a] + sizes[b]
            ):
                counts[a] += n_copies[b]
                counts[b] += n_copies[a]
        return pa.table({"node": cell["node"], "n": pa.array(counts, pa.int64())})

    partial_counts = cells.groupBy("group_id", "low", "high").applyInArrow(
        count_cell_neighbors, "node bigint, n bigint"
    )
    return partial_counts.groupBy("node").agg(F.sum("n").alias("n_partners"))


def _compute_cell_count(weight: Column) -> Column:
    return ceil(F.sum(weight) / CELL_WEIGHT)


def _assign_random_cells(members: DataFrame) -> DataFrame:
    """Assign a small group to one cell, and each member of a large group to two random cells.

    The hub is replicated to every cell of the first partitioning, because edited copies of a text
    may be similar only to the original.
    """
    n_cells = col("n_cells")
    first_bucket, second_bucket = (
        pmod(xxhash64("group", "node", lit(salt)), n_cells) for salt in (1, 2)
    )
    cell_indexes = (
        when(n_cells.isNull(), lit([0]))
        .when(col("node") == col("hub"), sequence(lit(0), n_cells - 1))
        .otherwise(array(first_bucket, n_cells + second_bucket))
    )
    assignments = members.withColumn("place", explode(cell_indexes))
    return assignments.withColumn("cell", xxhash64("group", "place"))


def _find_outlier_sets(texts: DataFrame, scheme: SimilarityScheme) -> DataFrame:
    """Return ``(node, n_own)`` for sets whose unique shingles exceed half the allowed difference.

    No two outliers can be similar, so they need not probe: their neighbors will find them. This
    avoids all-pairs comparison of many texts that each add unique content to a shared template.
    """

    def count_tokens(blocks: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for block in blocks:
            token_sets = list(scheme.token_sets(block["text"]))
            offsets = lengths_to_offsets(list(map(len, token_sets)))
            tokens, first_indexes, _, counts = np.unique_all(
                np.concatenate(token_sets).view(np.int64)
            )
            row_indexes = offsets_to_slice_ids(offsets)[first_indexes]
            yield tokens, counts, block["node"].take(row_indexes), np.diff(offsets)[
                row_indexes
            ]

    numerator, denominator = scheme.threshold.as_integer_ratio()
    n_unique = col("n_own")
    return (
        map_blocks(
            texts, count_tokens, "token bigint, n bigint, node bigint, size bigint"
        )
        .groupBy("token")
        .agg(
            F.sum("n").alias("n"),
            F.min("node").alias("node"),
            F.min("size").alias("size"),
        )
        .filter(col("n") == 1)
        .groupBy("node", "size")
        .agg(F.count("*").alias("n_own"))
        .filter(
            2 * numerator * n_unique
            > (denominator - numerator) * (col("size") - n_unique)
        )
        .drop("size")
    )


def _tile_comparisons(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Build cells that pair each probing node with every differently labelled member of its group.

    Members with the group's dominant label (``bulk``) need no comparison with each other. Grid 0
    pairs probing nodes outside that label with all members. Grid 1 pairs probing nodes inside it
    with the non-probing nodes outside it.
    """
    label_weights = members.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    dominant_labels = label_weights.groupBy("group").agg(
        max_by("label", "weight").alias("bulk")
    )
    is_minority = col("label") != col("bulk")
    is_probe = col("probes")
    role_conditions = {
        (0, True): is_minority & is_probe,
        (0, False): lit(True),
        (1, True): ~is_minority & is_probe,
        (1, False): is_minority & ~is_probe,
    }
    roles = [
        struct(
            lit(grid).alias("grid"),
            lit(is_row).alias("is_row"),
            condition.alias("is_in"),
        )
        for (grid, is_row), condition in role_conditions.items()
    ]
    assignments = (
        Lookup(dominant_labels, ["group"])
        .join(members)
        .select("*", inline(array(roles)))
    )
    assignments = assignments.filter("is_in")
    is_row = col("is_row")

    grid_shapes = assignments.groupBy("group", "grid").agg(
        _compute_cell_count(when(is_row, col("weight"))).alias("n_rows"),
        _compute_cell_count(when(~is_row, col("weight"))).alias("n_columns"),
    )

    def explode_stripes(is_own_axis: Column, n_stripes_col: str) -> Column:
        hashed_stripe = array(pmod(xxhash64("node"), n_stripes_col))
        all_stripes = sequence(lit(0), col(n_stripes_col) - 1)
        return explode(when(is_own_axis, hashed_stripe).otherwise(all_stripes))

    return (
        Lookup(grid_shapes.dropna(), ["group", "grid"])
        .join(assignments)
        .join(texts, "node")
        .withColumn("row", explode_stripes(is_row, "n_rows"))
        .withColumn("column", explode_stripes(~is_row, "n_columns"))
        .withColumn("cell", xxhash64("group", "grid", "row", "column"))
    )


def _links(cells: DataFrame, scheme: SimilarityScheme) -> DataFrame:
    """Return spanning edges ``(a, b)`` between labels connected by similar texts in each cell."""

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        bitsets = _build_shingle_bitsets(cell["text"].to_pylist(), scheme.width)
        edges = np.array(
            list(_iter_spanning_edges(cell["label"].to_pylist(), bitsets, scheme)),
            np.int64,
        )
        return pa.table(list(edges.reshape(-1, 2).T), names=["a", "b"])

    by_cell = cells.select("cell", "label", "text").groupBy("cell")
    return by_cell.applyInArrow(find_cell_edges, "a bigint, b bigint")


def _build_shingle_bitsets(texts: Sequence[str], width: int) -> list[int]:
    """Encode each text's shingles as an integer bitset, comparing actual words and not hashes."""
    shingle_ids = defaultdict(count().__next__)
    bitsets = []
    for text in texts:
        words = text.encode().lower().split()
        shingles = zip(*(words[offset:] for offset in range(min(width, len(words)))))
        bit_indexes = np.fromiter(map(shingle_ids.__getitem__, shingles), np.int64)
        mask = np.zeros(len(shingle_ids), bool)
        mask[bit_indexes] = True
        bitsets.append(
            int.from_bytes(np.packbits(mask, bitorder="little").tobytes(), "little")
        )
    return bitsets


def _iter_spanning_edges(
    labels: list[int], bitsets: list[int], scheme: SimilarityScheme
) -> Iterator[tuple[int, int]]:
    """Search breadth-first from each smallest unvisited label, yielding ``(root, label)`` edges."""
    unvisited = defaultdict(list)
    for label, bits in sorted(zip(labels, bitsets), reverse=True):
        unvisited[label].append((bits, bits.bit_count()))

    def is_similar_to_any(bits: int, size: int, others: list[tuple[int, int]]) -> bool:
        return any(
            scheme.is_similar((bits & other).bit_count(), size + other_size)
            for other, other_size in others
        )

    while unvisited:
        root, queue = unvisited.popitem()
        for bits, size in queue:
            for label in [
                key
                for key, others in unvisited.items()
                if is_similar_to_any(bits, size, others)
            ]:
                queue.extend(unvisited.pop(label))
                yield root, label
