"""Finds benchmark passages in a corpus using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of positional shingles. A text that contains ``k`` of its
``n`` shingles must contain at least one of any ``n - k + 1``, so only that prefix of the rarest
shingles is joined to the corpus. A match determines where the window would start. Candidates that
fall outside the text are dropped, and the rest are verified by comparing words.

The corpus is scanned twice and never shuffled. The benchmark stays distributed and can be any size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    zeroifnull,
)

from tallyhouse.llm.blocks import map_blocks, with_computed_columns
from tallyhouse.llm.corpus import (
    build_row_key,
    store,
    get_unused_column_name,
    sanitize_text,
)
from tallyhouse.llm.words import SPLIT_ON_WHITESPACE_AND_SYMBOLS, HashedWords
from tallyhouse.operators.skew import Lookup

# Maximum number of 64-bit cells in a Bloom filter (32 MB). Saturation only adds false positives.
_MAX_FILTER_CELLS = 2**22

# Bit offsets of the token hash fields that select its three bits within a cell.
_BIT_FIELDS = (46, 52, 58)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    shingle: int = 3,
    min_containment: float = 1.0,
    min_hit_share: float = 0.05,
) -> DataFrame:
    """Return ``(doc_id, text_hash, n_words, n_hit, spans, item_ids, contaminated)`` per input row.

    A word is a run of ASCII letters, ASCII digits and non-ASCII code points, with A to Z
    lowercased. ``items`` has columns ``item_id`` and ``text``. Each sequence of ``window``
    consecutive words in an item is a window, as is a shorter non-empty item. A window matches an
    equally long span of a document that has at least ``min_containment`` of its shingles at the
    same positions. The default requires an exact match.

    ``spans`` holds the merged, zero-based ``(start, stop)`` ranges of matched words, and ``n_hit``
    is their total length. A document is contaminated if it has matched words and they make up at
    least ``min_hit_share`` of its words. ``item_ids`` lists the distinct matched items, ascending.

    Null or empty text has no words. An item with a null id still matches but is not listed.
    Duplicate documents get identical results, and duplicate items count once. An empty benchmark
    matches nothing. Other columns of either table are ignored.
    """
    shingle = min(shingle, window)
    texts = docs.select(build_row_key().alias("row"), sanitize_text().alias("text"))
    windows = store(_build_item_windows(items, window, shingle))
    # Items shorter than a shingle use their own length as an additional shingle width.
    widths = [row.width for row in windows.select("width").distinct().collect()]

    prefixes = Lookup(
        _select_prefix_tokens(windows, texts, widths, min_containment), ["token"]
    )
    scanned_docs = store(
        _find_candidate_shingles(
            texts, _build_bloom_filter(prefixes.rows), widths, window, shingle
        )
    )
    candidates = scanned_docs.select("row", "n_words", inline("sightings"))
    matches = store(_verify_candidates(prefixes.join(candidates)))

    items_by_phrase = Lookup(windows.select("phrase", "item_id").distinct(), ["phrase"])
    item_ids = sort_array(collect_set("item_id")).alias("item_ids")
    matched_items = items_by_phrase.join(matches).groupBy("row").agg(item_ids)
    doc_hits = _merge_hit_spans(matches).join(matched_items, "row")

    threshold = Fraction(str(min_hit_share))
    n_hit = zeroifnull("n_hit")
    meets_threshold = (
        n_hit * threshold.denominator >= col("n_words") * threshold.numerator
    )
    return scanned_docs.join(doc_hits, "row", "left").select(
        "row.*",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & meets_threshold).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options: float) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_contamination` does not flag, unchanged."""
    key_col = get_unused_column_name(docs, "row")
    contaminated_docs = find_contamination(docs, items, **options).filter(
        "contaminated"
    )
    contaminated_keys = store(
        contaminated_docs.select(struct("doc_id", "text_hash").alias(key_col))
    )
    return docs.join(contaminated_keys, build_row_key() == col(key_col), "anti")


def _build_item_windows(items: DataFrame, window: int, shingle_width: int) -> DataFrame:
    """Return ``(item_id, width, phrase, tokens)`` for each window. A token is a shingle hash."""

    def tokenize(texts: pa.Array) -> tuple:
        words = HashedWords(texts, SPLIT_ON_WHITESPACE_AND_SYMBOLS)
        tokens, offsets = words.shingles(shingle_width, keep_short=True)
        phrases = list(map(words.phrase, words.bounds[:-1], words.bounds[1:]))
        return phrases, pa.LargeListArray.from_arrays(offsets, tokens.view(np.int64))

    def build_window(start: Column) -> Column:
        return struct(
            array_join(F.slice("words", start, window), " ").alias("phrase"),
            F.slice("tokens", start, window - shingle_width + 1).alias("tokens"),
        )

    schema = "phrase string, tokens array<bigint>"
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    return (
        with_computed_columns(
            items.select("item_id", "text"), sanitize_text(), tokenize, schema
        )
        .filter(col("phrase") != "")
        .withColumn("words", split("phrase", " "))
        .select(
            "item_id",
            least(size("words"), lit(shingle_width)).alias("width"),
            inline(transform(starts, build_window)),
        )
    )


def _select_prefix_tokens(
    windows: DataFrame, texts: DataFrame, widths: Sequence[int], min_containment: float
) -> DataFrame:
    """Select each distinct window's tokens with the lowest corpus frequency, with their offsets."""
    threshold = Fraction(str(min_containment))
    n_tokens = size("tokens")
    n_needed = greatest(
        ceil(n_tokens * threshold.numerator / threshold.denominator), lit(1)
    )
    distinct_windows = windows.select("phrase", "width", "tokens").distinct()
    shingles = distinct_windows.select(
        "phrase",
        "width",
        n_tokens.alias("n_tokens"),
        n_needed.alias("n_needed"),
        posexplode("tokens").alias("offset", "token"),
    )
    bloom_filter = _build_bloom_filter(windows.select(explode("tokens").alias("token")))

    def count_tokens(blocks: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for block in blocks:
            words = HashedWords(block["text"], SPLIT_ON_WHITESPACE_AND_SYMBOLS)
            for width in widths:
                tokens, _ = words.shingles(width)
                yield np.unique(
                    tokens[_probe_bloom_filter(bloom_filter, tokens)].view(np.int64),
                    return_counts=True,
                )

    counts = map_blocks(texts.select("text"), count_tokens, "token bigint, n bigint")
    frequencies = Lookup(
        counts.groupBy("token").agg(F.sum("n").alias("frequency")), ["token"]
    )
    by_frequency = Window.partitionBy("phrase").orderBy(
        zeroifnull("frequency"), "token", "offset"
    )
    return (
        frequencies.join(shingles, "left")
        .withColumn("rarity", row_number().over(by_frequency))
        .filter(col("rarity") <= col("n_tokens") - col("n_needed") + 1)
        .drop("rarity", "frequency")
    )


def _find_candidate_shingles(
    texts: DataFrame,
    cells: np.ndarray,
    widths: Sequence[int],
    window: int,
    shingle_width: int,
) -> DataFrame:
    """Find each text's shingles that pass the Bloom filter, with the context a window could span."""

    def scan_block(block: pa.Array) -> tuple:
        words = HashedWords(block, SPLIT_ON_WHITESPACE_AND_SYMBOLS)
        candidates = [[] for _ in range(len(block))]
        for width in widths:
            context_radius = window - shingle_width if width == shingle_width else 0
            tokens, offsets = words.shingles(width)
            hit_indexes = _probe_bloom_filter(cells, tokens)
            rows = np.searchsorted(offsets, hit_indexes, "right") - 1
            hits = np.column_stack(
                [rows, tokens[hit_indexes].view(np.int64), hit_indexes - offsets[rows]]
            )
            for row, token, position in hits.tolist():
                start = max(position - context_radius, 0)
                stop = min(position + width + context_radius, words.counts[row])
                context = words.phrase(
                    words.bounds[row] + start, words.bounds[row] + stop
                )
                candidates[row].append((token, position, start, context))
        return words.counts, candidates

    candidate_type = (
        "struct<token bigint, position int, context_start int, context string>"
    )
    schema = f"n_words bigint, sightings array<{candidate_type}>"
    return with_computed_columns(texts, col("text"), scan_block, schema).drop("text")


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return ``(row, phrase, start, stop)`` for the candidates that are true matches."""
    length = col("n_tokens") + col("width") - 1
    start = col("position") - col("offset")
    is_long_enough = col("n_words") >= length
    is_in_bounds = (start >= 0) & (start + length <= col("n_words"))

    def shingle_matches_at(index: Column) -> Column:
        context_offset = greatest(start - col("context_start"), lit(0))
        text_shingle = F.slice("seen", context_offset + index, "width")
        return text_shingle == F.slice("wanted", index, "width")

    n_matching = size(F.filter(sequence(lit(1), "n_tokens"), shingle_matches_at))
    word_arrays = struct(
        split("context", " ").alias("seen"), split("phrase", " ").alias("wanted")
    )
    return (
        candidates.filter(is_long_enough & is_in_bounds)
        .select("*", inline(array(word_arrays)))
        .filter(n_matching >= col("n_needed"))
        .select("row", "phrase", start.alias("start"), (start + length).alias("stop"))
    )


def _merge_hit_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into spans and return ``(row, n_hit, spans)``."""
    by_position = Window.partitionBy("row").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("is_new", col("start") > prev_max_stop)
        .withColumn("span", count_if("is_new").over(by_position))
        .groupBy("row", "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("row")
        .agg(
            F.sum(col("stop") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "stop"))).alias("spans"),
        )
    )


def _build_bloom_filter(rows: DataFrame) -> np.ndarray:
    """Build the cells of a Bloom filter on ``token``, to prune most of the corpus before a join."""
    n_cells = min(2 ** (2 * rows.count()).bit_length(), _MAX_FILTER_CELLS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(token, {n}) & 63))" for n in _BIT_FIELDS
    )
    by_cell = rows.groupBy(pmod("token", n_cells).alias("cell"))
    non_empty_cells = by_cell.agg(bit_or(expr(mask_sql)).alias("bits")).toArrow()
    cells = np.zeros(n_cells, np.int64)
    cells[non_empty_cells["cell"].to_numpy()] = non_empty_cells["bits"].to_numpy()
    return cells.view(np.uint64)


def _probe_bloom_filter(cells: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Return the indexes of the tokens that may be in the Bloom filter."""
    token_cells = cells[(tokens & (len(cells) - 1)).view(np.int64)]
    indexes = np.flatnonzero(token_cells != 0)
    for shift in _BIT_FIELDS:
        indexes = indexes[
            token_cells[indexes] >> (tokens[indexes] >> shift & 63) & 1 != 0
        ]
    return indexes
