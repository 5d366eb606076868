"""Exact Jaccard similarity self-join of documents, based on word shingles.

Identical shingle sets are deduplicated first. Each set then allocates its probes (see ``segments``)
to the segments that match the fewest other sets. Most sets can allocate all probes to unshared
segments and are pruned at this stage. Only the remaining sets index their one-deletion
neighbourhoods, and the resulting candidates are verified exactly against their words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.llm.blocks import map_blocks, with_computed_columns
from tallyhouse.llm.candidate_groups import (
    find_similarity_components,
    count_similar_neighbors,
)
from tallyhouse.llm.corpus import (
    build_row_key,
    store,
    get_unused_column_name,
    sanitize_text,
)
from tallyhouse.llm.segments import SimilarityScheme
from tallyhouse.operators.skew import Lookup

# Empty segments match unrelated sets, so they are probed only as a last resort.
_EMPTY_SEGMENT_COST = 2**40


class _JoinTables(NamedTuple):
    """Materialized intermediate tables of a similarity join, related by the set ``digest``."""

    rows: DataFrame  # one row per document
    sets: DataFrame  # one row per distinct shingle set
    texts: DataFrame  # text of each indexed set, keyed by node
    linked: DataFrame  # nodes with at least one similar node, and their group_id


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``(doc_id, text_hash, n_shingles, component_id)`` for each row of ``docs``.

    Text is split on ASCII whitespace, with A-Z lowercased. Its shingle set holds the distinct
    sequences of ``width`` words, or a single shingle of all words if the text is shorter. Two rows
    are linked if the Jaccard similarity of their sets is at least ``threshold``. ``component_id``
    is the smallest ``doc_id`` in the row's connected component, including the row itself.

    Texts that are null or have no words are never linked. Each row is matched on its own text, even
    if its id is null or duplicated. Empty input gives empty output, and other columns are ignored.
    """
    return _assign_component_ids(
        _run_similarity_join(docs, SimilarityScheme(width, threshold))
    ).drop("digest")


def count_links(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Return :func:`find_near_duplicate_groups` plus ``n_links``, the number of other linked rows.

    Exact duplicates and repeated rows each count separately, and a text without words has no links.
    Pairs are not materialized, but all distinct sets in a component are compared, which grouping
    alone does not require.
    """
    scheme = SimilarityScheme(width, threshold)
    tables = _run_similarity_join(docs, scheme)
    copy_counts = tables.sets.select("digest", "size", "n_copies")
    neighbor_counts = count_similar_neighbors(
        store(tables.linked.join(copy_counts, "digest")), tables.texts, scheme
    )
    link_counts = (
        copy_counts.join(tables.linked.join(neighbor_counts, "node"), "digest", "left")
        .select(
            "digest", (col("n_copies") - 1 + zeroifnull("n_partners")).alias("n_links")
        )
        .filter(col("n_links") > 0)
    )
    result = Lookup(link_counts, ["digest"]).join(
        store(_assign_component_ids(tables)), "left"
    )
    return result.fillna({"n_links": 0}).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one unmodified row, with the smallest id, per :func:`find_near_duplicate_groups` group."""
    groups = find_near_duplicate_groups(docs, width, threshold)
    key_col = get_unused_column_name(docs, "row")
    representatives = groups.filter(col("doc_id").eqNullSafe(col("component_id")))
    representatives = representatives.select(
        struct("doc_id", "text_hash").alias(key_col)
    )
    retained = docs.withColumn(key_col, build_row_key()).join(
        representatives.hint("shuffle_hash"), key_col, "semi"
    )
    return retained.dropDuplicates([key_col]).drop(key_col)


def _run_similarity_join(docs: DataFrame, scheme: SimilarityScheme) -> _JoinTables:
    texts = docs.select(build_row_key().alias("row"), sanitize_text().alias("text"))
    rows = store(_compute_set_metadata(texts, scheme))
    sets = store(
        rows.filter(col("size") > 0)
        .groupBy("digest", "size", "bands")
        .agg(
            F.min("row").alias("row"),
            F.min("row.doc_id").alias("least_id"),
            count("*").alias("n_copies"),
        )
    )

    candidates = (
        _filter_sets_with_costly_probes(sets, texts, scheme)
        .join(texts, "row")
        .dropDuplicates(["row"])
    )
    candidates = store(candidates.withColumn("node", monotonically_increasing_id()))
    members = _build_candidate_groups(_build_postings(candidates, scheme))
    node_texts = candidates.select("node", "text")
    components = find_similarity_components(members, node_texts, scheme)
    linked = store(
        candidates.select("node", "digest", "least_id").join(components, "node")
    )
    return _JoinTables(rows, sets, node_texts, linked)


def _assign_component_ids(tables: _JoinTables) -> DataFrame:
    """Assign each row the minimum id of its component, else of its exact duplicates, else its own."""
    rows, sets, _, linked = tables
    min_ids = Lookup(
        linked.groupBy("group_id").agg(F.min("least_id").alias("id")), ["group_id"]
    )
    ids_by_digest = (
        min_ids.join(linked)
        .select("digest", "id")
        .union(sets.filter(col("n_copies") > 1).select("digest", "least_id"))
        .groupBy("digest")
        .agg(F.min("id").alias("id"))
    )
    component_id = coalesce("id", "doc_id").alias("component_id")
    rows_with_ids = Lookup(ids_by_digest, ["digest"]).join(
        rows.select("row.*", "digest", "size"), "left"
    )
    n_shingles = col("size").alias("n_shingles")
    return rows_with_ids.select(
        "doc_id", "text_hash", "digest", n_shingles, component_id
    )


def _compute_set_metadata(texts: DataFrame, scheme: SimilarityScheme) -> DataFrame:
    def compute_metadata(batch: pa.Array) -> tuple[list, ...]:
        sets = list(scheme.token_sets(batch))
        digests = [hashlib.sha256(tokens).digest()[:16] for tokens in sets]
        sizes = [len(tokens) for tokens in sets]
        return digests, sizes, [scheme.bands(size) for size in sizes]

    bands_type = "array<struct<band int, n_segments int, n_probes int>>"
    schema = f"digest binary, size bigint, bands {bands_type}"
    return with_computed_columns(texts, col("text"), compute_metadata, schema).drop(
        "text"
    )


def _filter_sets_with_costly_probes(
    sets: DataFrame, texts: DataFrame, scheme: SimilarityScheme
) -> DataFrame:
    """Return the sets that have fewer unshared segments than required probes in at least one band."""

    def compute_signatures(batch: pa.Array) -> list[list]:
        signatures_by_text = [
            [
                (band.band, scheme.signatures(tokens, band).view(np.int64))
                for band in scheme.bands(len(tokens))
            ]
            for tokens in scheme.token_sets(batch)
        ]
        return [signatures_by_text]

    schema = "bands array<struct<band int, signatures array<bigint>>>"
    segment_counts = (
        with_computed_columns(
            texts.select("row.doc_id", "text"), col("text"), compute_signatures, schema
        )
        .select("doc_id", inline("bands"))
        .select("doc_id", "band", explode("signatures").alias("signature"))
        .groupBy("band", "signature")
        .agg(F.min("doc_id").alias("least_id"), count("*").alias("n_copies"))
        .groupBy("least_id", "band", "n_copies")
        .agg(count("*").alias("n_free"))
    )
    # A segment is unique to a set if its occurrence count equals the set's copy count. Exclude ids
    # that map to multiple sets, because their counts cannot be attributed to a single set.
    ambiguous_ids = sets.groupBy("least_id").count().filter(col("count") > 1)
    unambiguous_counts = segment_counts.join(ambiguous_ids, "least_id", "anti")
    return (
        sets.select("*", inline("bands"))
        .join(unambiguous_counts, ["least_id", "band", "n_copies"], "left")
        .filter(zeroifnull("n_free") < col("n_probes"))
        .select("row", "digest", "least_id")
    )


def _build_postings(sets: DataFrame, scheme: SimilarityScheme) -> DataFrame:
    """Build the inverted index of each set's segments per band, whole and with one token deleted."""

    def generate_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            band_metadata, entries = [], []
            for node, tokens in zip(
                batch["node"].to_pylist(), scheme.token_sets(batch["text"])
            ):
                for band in scheme.bands(len(tokens)):
                    n_spare = 2 * band.n_segments - band.n_probes
                    band_metadata.append((node, len(tokens), band.band, n_spare))
                    entries.append(scheme.neighbourhood(tokens, band))
            n_entries = [len(columns[0]) for columns in entries]
            metadata_columns = (
                np.repeat(values, n_entries) for values in zip(*band_metadata)
            )
            yield [*metadata_columns, *map(np.concatenate, zip(*entries))]

    schema = (
        "node bigint, size int, band int, n_spare int, "
        "segment int, signature bigint, is_reduced boolean, is_empty boolean"
    )
    return map_blocks(sets.select("node", "text"), generate_postings, schema)


def _build_candidate_groups(postings: DataFrame) -> DataFrame:
    """Group the sets that probe a posting list with the sets that appear in it.

    Similar sets share many posting lists, so lists with the same minimum node are merged into one
    group. A set's ``typicality`` increases with the number of other sets that share its segments.
    """
    list_stats = postings.groupBy("signature").agg(
        count_if(~col("is_reduced")).alias("n_whole"),
        count_if("is_reduced").alias("n_reduced"),
        F.min("node").alias("group"),
    )
    can_match = (col("n_whole") > 0) & (col("n_whole") + col("n_reduced") > 1)
    matching_postings = store(
        Lookup(list_stats.filter(can_match), ["signature"]).join(postings)
    )

    probes = store(_select_cheapest_probes(matching_postings))
    list_key = ["signature", "is_reduced"]
    probed_lists = Lookup(probes.select(*list_key).distinct(), list_key)
    member_cols = ["group", "node", "size"]
    segment_frequency = when(~col("is_reduced") & ~col("is_empty"), col("n_whole"))
    return (
        probes.select(*member_cols, lit(True).alias("probes"))
        .union(
            probed_lists.join(matching_postings, "semi").select(
                *member_cols, lit(False)
            )
        )
        .groupBy(*member_cols)
        .agg(F.max("probes").alias("probes"))
        .join(
            matching_postings.groupBy("node").agg(
                F.sum(segment_frequency).alias("typicality")
            ),
            "node",
        )
    )


def _select_cheapest_probes(matching_postings: DataFrame) -> DataFrame:
    """Greedily select the posting lists ``(signature, is_reduced)`` that each set probes.

    A probe's cost is the total length of the lists it reads. Probes with no matches cost nothing
    and have no row here, so the cheapest are selected by dropping the ``n_spare`` most expensive.
    """
    is_whole = ~col("is_reduced")
    empty_penalty = when(col("is_empty"), _EMPTY_SEGMENT_COST).otherwise(0)

    def build_list_read(probe: int, reads_reduced: Column, n_matches: Column) -> Column:
        cost = when(n_matches > 0, n_matches + empty_penalty)
        entry = struct(lit(probe), reads_reduced, cost)
        return entry.cast("struct<probe int, of_reduced boolean, n bigint>")

    list_reads = array(
        build_list_read(1, lit(False), when(is_whole, col("n_whole") - 1)),
        build_list_read(
            2, is_whole, when(is_whole, col("n_reduced")).otherwise(col("n_whole"))
        ),
    )
    segment_window = Window.partitionBy("node", "band", "segment")
    first_cost, second_cost = (
        F.sum(when(col("probe") == probe, col("n"))).over(segment_window)
        for probe in (1, 2)
    )
    # The second probe depends on the first, so it must never rank as cheaper.
    cost = when(col("probe") == 1, first_cost).otherwise(
        greatest(first_cost, second_cost)
    )
    cost_window = Window.partitionBy("node", "band").orderBy(
        desc("cost"), desc("probe"), "segment"
    )
    return (
        matching_postings.repartition("node", "band")
        .select("*", inline(list_reads))
        .withColumn("cost", cost)
        .filter(col("cost").isNotNull())
        .withColumn("place", dense_rank().over(cost_window))
        .filter((col("place") > col("n_spare")) & col("n").isNotNull())
        .select(
            "group", "node", "size", "signature", col("of_reduced").alias("is_reduced")
        )
    )
