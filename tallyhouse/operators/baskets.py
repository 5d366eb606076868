"""Find pairs of items that co-occur in multiple baskets.

In column names, "giant" refers to a large basket (above the size limit) and "ordinary" to a small
one (at or below it).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from tallyhouse.operators.skew import Lookup, null_safe_join
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import checkpoint

# Baskets with up to this many items are always cheap enough to explode into pairs directly.
MIN_BASKET_SIZE_LIMIT = 512

# Number of tiles per side in the self-join of items shared by large baskets.
_N_TILES = 16


def find_frequent_pairs(
    df: DataFrame, basket: str, item: str, min_size_limit: int = MIN_BASKET_SIZE_LIMIT
) -> DataFrame:
    """Find all item pairs that co-occur in at least two baskets. Exact for any basket size.

    Returns ``item_a`` < ``item_b``, ``n_together``, the basket counts ``n_a`` and ``n_b``, and
    ``lift``, the ratio of observed co-occurrences to those expected under independence.

    Large baskets are not exploded into pairs, since almost all of those pairs would occur only
    once. Any qualifying pair also appears in a small basket or a second large one, so candidates
    are generated from those two sources. A candidate's co-occurrences in large baskets are then
    counted by intersecting the two items' lists of large baskets.
    """
    basket_items_df = checkpoint(
        df.select(col(basket).alias("basket"), col(item).alias("item"))
        .dropna()
        .distinct()
    )
    sizes_df = basket_items_df.groupBy("basket").agg(count("*").alias("size"))
    # Safe to collect: the distinct sizes sum to at most the row count, so the histogram is small.
    histogram = dict(sizes_df.groupBy("size").count().collect())
    size_limit = _compute_basket_size_limit(histogram, min_size_limit)
    n_large_baskets = sum(n for size, n in histogram.items() if size > size_limit)

    if n_large_baskets:
        large_baskets_df = sizes_df.filter(col("size") > size_limit).select(
            "basket", lit(True).alias("is_giant")
        )
        basket_items_df = (
            Lookup(large_baskets_df, ["basket"])
            .join(basket_items_df, "left")
            .fillna({"is_giant": False})
        )
    else:
        basket_items_df = basket_items_df.withColumn("is_giant", lit(False))
    large_basket_ids = sort_array(collect_list(when(col("is_giant"), col("basket"))))
    item_counts_df = basket_items_df.groupBy("item").agg(
        count("*").alias("n"), large_basket_ids.alias("giants")
    )
    item_lookup = Lookup(item_counts_df.filter(col("n") > 1), ["item"])

    cooccurrences_df = _generate_basket_pairs(
        item_lookup.join(basket_items_df.filter(~col("is_giant")))
    )
    if n_large_baskets > 1:
        cooccurrences_df = cooccurrences_df.union(
            _large_basket_candidate_pairs(item_lookup.rows).selectExpr("*", "0", "true")
        )
    pairs_df = candidates_df = _select_candidate_pairs(cooccurrences_df)
    for side in ("a", "b"):
        rename_map = {name: f"{name}_{side}" for name in item_lookup.rows.columns}
        pairs_df = item_lookup.join(
            pairs_df, renamed=rename_map, keys_like=candidates_df
        )

    n_together = col("n_ordinary") + F.size(array_intersect("giants_a", "giants_b"))
    expected_count = col("n_a").cast("double") * col("n_b") / sum(histogram.values())
    return (
        pairs_df.select(
            "item_a", "item_b", n_together.alias("n_together"), "n_a", "n_b"
        )
        .filter(col("n_together") > 1)
        .withColumn("lift", col("n_together") / expected_count)
    )


def _compute_basket_size_limit(histogram: dict[int, int], min_size_limit: int) -> int:
    """Return the h-index of the basket sizes, with ``min_size_limit`` as a lower bound.

    The h-index is the largest ``h`` such that ``h`` baskets have at least ``h`` items. With that
    limit, no small basket has more than ``h`` items and no item is in more than ``h`` large
    baskets, which bounds both kinds of list by the square root of the row count.
    """
    size_limit, n_baskets = min_size_limit, 0
    for size in sorted(histogram, reverse=True):
        n_baskets += histogram[size]
        size_limit = max(size_limit, min(size, n_baskets))
    return size_limit


def _generate_basket_pairs(small_basket_items_df: DataFrame) -> DataFrame:
    item_struct = struct("item", (F.size("giants") > 0).alias("in_giant"))
    baskets_df = small_basket_items_df.groupBy("basket").agg(
        sort_array(collect_list(item_struct)).alias("items")
    )
    return _explode_pairs(baskets_df, "items", "a", "b").selectExpr(
        "a.item AS item_a",
        "b.item AS item_b",
        "1 AS n",
        "a.in_giant AND b.in_giant AS in_giants",
    )


def _select_candidate_pairs(cooccurrences_df: DataFrame) -> DataFrame:
    """Keep pairs found in at least two small baskets, or whose items are each in a large basket."""
    counts_df = cooccurrences_df.groupBy("item_a", "item_b", "in_giants").agg(
        F.sum("n").alias("n_ordinary")
    )
    return checkpoint(counts_df.filter((col("n_ordinary") > 1) | col("in_giants")))


def _explode_pairs(
    df: DataFrame, array_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Explode a sorted array column of bounded size into one row per pair of elements."""
    remaining_elements = F.slice(array_col, col("_index") + 2, F.size(array_col))
    return (
        df.filter(F.size(array_col) > 1)
        .select("*", posexplode(array_col).alias("_index", first_col))
        .withColumn(second_col, explode(remaining_elements))
        .drop(array_col, "_index")
    )


def _large_basket_candidate_pairs(items_df: DataFrame) -> DataFrame:
    """Return a superset of the item pairs that co-occur in two large baskets.

    The self-join is tiled to distribute the work across tasks.
    """
    overlaps_df = _large_basket_overlaps(items_df)
    join_keys = ["giant", "other", "tile_a", "tile_b"]

    def build_join_side(
        item_col: str, own_tile_col: str, other_tile_col: str
    ) -> DataFrame:
        tiled_df = overlaps_df.select(
            "giant",
            "other",
            col("item").alias(item_col),
            pmod(F.hash("item"), _N_TILES).alias(own_tile_col),
            explode(sequence(lit(0), lit(_N_TILES - 1))).alias(other_tile_col),
        )
        # Repartition explicitly: the join output is far larger than its input, so Spark would
        # choose too few partitions based on input size.
        return tiled_df.repartition(
            shuffle_partitions(items_df.sparkSession), *join_keys
        ).hint("merge")

    left_df = build_join_side("item_a", "tile_a", "tile_b")
    right_df = build_join_side("item_b", "tile_b", "tile_a")
    pairs_df = null_safe_join(left_df, right_df, join_keys).filter(
        col("item_a") < col("item_b")
    )
    return pairs_df.select("item_a", "item_b")


def _large_basket_overlaps(items_df: DataFrame) -> DataFrame:
    """Return ``(giant, other, item)`` for the items each large basket shares with each later one.

    Every item pair within an overlap qualifies. When a basket's overlaps mostly coincide, pairing
    them separately would produce many duplicates, so they are merged into a single overlap with
    ``other`` set to null.
    """
    shared_df = _explode_pairs(
        items_df.select("item", "giants"), "giants", "giant", "other"
    )
    grouped_overlap_sizes = shared_df.groupBy("giant", "other").count().groupBy("giant")
    merged_costs_df = shared_df.groupBy("giant").agg(
        F.pow(count_distinct("item"), 2).alias("cost_merged")
    )
    costs_df = grouped_overlap_sizes.agg(
        F.sum(F.pow("count", 2)).alias("cost_apart")
    ).join(merged_costs_df, "giant")
    other_basket = when(col("cost_apart") <= col("cost_merged"), col("other")).alias(
        "other"
    )
    return (
        Lookup(costs_df, ["giant"])
        .join(shared_df)
        .select("giant", other_basket, "item")
        .distinct()
    )
