"""Connected components for grouping items that are transitively linked by shared keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.skew import Lookup
from tallyhouse.sources.scratch import checkpoint, materialize


def group_by_shared_keys(
    memberships: DataFrame, item_col: str, key_col: str
) -> DataFrame:
    """Return ``(item_col, group_id)`` for each item that shares a key with another item.

    ``group_id`` is the smallest item in the group. Null items and null keys are ignored. Each item
    is linked only to the smallest item with the same key, so there are never more edges than rows.
    """
    pairs = checkpoint(
        memberships.select(col(item_col).alias("a"), col(key_col).alias("key"))
        .dropna()
        .distinct()
    )
    shared_keys = (
        pairs.groupBy("key")
        .agg(F.min("a").alias("b"), count("*").alias("n_holders"))
        .filter(col("n_holders") > 1)
    )
    edges = Lookup(shared_keys, ["key"]).join(pairs).select("a", "b")
    return connected_components(edges).withColumnRenamed("node", item_col)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, group_id)`` for the graph with undirected edges ``(a, b)``.

    ``group_id`` is the smallest node in the component. Nodes with only self-loops are excluded.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration merges every node into the neighbour with the lowest hash, so
    the graph shrinks by a constant factor and even a path graph converges in O(log n) iterations.
    """
    contractions: list[Lookup] = []
    while not contractions or not contractions[-1].is_empty:
        symmetric_edges = materialize(_symmetrize_edges(edges))
        contraction = Lookup(
            _contraction_targets(symmetric_edges, seed=len(contractions)), ["node"]
        )
        contractions.append(contraction)
        edges = contraction.join(
            symmetric_edges, renamed={"node": "a", "target": "new_a"}
        )
        edges = contraction.join(
            edges, renamed={"node": "b", "target": "new_b"}, keys_like=symmetric_edges
        )
        edges = edges.select(col("new_a").alias("a"), col("new_b").alias("b"))

    # Resolve contractions too large to broadcast in reverse order, so each is shuffled only once.
    later_contractions: list[Lookup] = []
    for contraction in reversed(contractions[1:-1]):
        if contraction.broadcasts():
            later_contractions = [contraction, *later_contractions]
        else:
            later_contractions = [
                Lookup(_resolve_targets(contraction.rows, later_contractions), ["node"])
            ]
    roots = checkpoint(_resolve_targets(contractions[0].rows, later_contractions))
    group_ids = roots.groupBy("target").agg(F.min("node").alias("group_id"))
    return Lookup(group_ids, ["target"]).join(roots).select("node", "group_id")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("b").alias("a"), col("a").alias("b"))
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        inline(array(struct("a", "b"), reversed_edge))
    ).distinct()


def _contraction_targets(symmetric_edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours.

    The first iteration, and any node of degree one, uses the smallest node instead. This collapses
    stars and isolated edges in one step, whereas hashing would leave half of them.
    """
    hashed_node, hashed_neighbour = (
        struct(xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    )
    min_hash_node = F.min(least(hashed_node, hashed_neighbour))["node"]
    min_node = F.min(least("a", "b"))
    target = (
        min_node
        if seed == 0
        else when(count("*") == 1, min_node).otherwise(min_hash_node)
    )
    return symmetric_edges.groupBy(col("a").alias("node")).agg(target.alias("target"))


def _resolve_targets(targets: DataFrame, later_contractions: list[Lookup]) -> DataFrame:
    """Resolve each node's final target by applying the later contractions in order."""
    for contraction in later_contractions:
        joined = contraction.join(
            targets, "left", renamed={"node": "target", "target": "next"}
        )
        targets = joined.select("node", coalesce("next", "target").alias("target"))
    return targets
