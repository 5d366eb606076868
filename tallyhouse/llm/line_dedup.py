"""Deduplicate lines across documents using only built-in DataFrame functions.

Only line hashes are sorted, and the result is one bitmap per document. The text itself is not
shuffled while the bitmaps are computed; applying them is a separate step.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    asc_nulls_last,
    btrim,
    coalesce,
    col,
    collect_set,
    first,
    flatten,
    length,
    lit,
    md5,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
    zip_with,
)

from tallyhouse.llm.corpus import (
    lower_ascii,
    build_row_key,
    store,
    get_unused_column_name,
    sanitize_text,
)
from tallyhouse.session import shuffle_partitions

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def compute_keep_bitmaps(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Compute the lines to keep per document: ``(doc_id, text_hash, n_lines, n_dropped, keep)``.

    Text is split on line feeds. A line's deduplication key is the trimmed line with A-Z lowercased;
    keys are compared by their 128-bit hashes. A key of at least ``min_length`` code points is kept
    only in the smallest ``doc_id`` that contains it, where all of its occurrences are kept.

    ``keep`` is a run-length encoded bitmap of the kept lines, as zero-based ``(start, length)``
    ranges. A null or empty text counts as one empty line. Rows that share an id count as one
    document, and null ids sort last. Rows with the same id and text produce a single result row.
    """
    lines = split(sanitize_text(), "\n")
    keys = transform(lines, lambda line: lower_ascii(btrim(line, lit(_WHITE_SPACE))))
    hashes = transform(
        keys, lambda key: when(length(key) >= min_length, unhex(md5(key)))
    )
    hashed = store(docs.select(build_row_key().alias("row"), hashes.alias("hashes")))

    occurrences = hashed.select(
        "row.*", posexplode("hashes").alias("position", "line_hash")
    )
    dropped = (
        _find_duplicate_occurrences(occurrences.filter(col("line_hash").isNotNull()))
        .groupBy(struct("doc_id", "text_hash").alias("row"))
        .agg(sort_array(collect_set("position")).alias("dropped"))
    )
    line_counts = hashed.groupBy("row").agg(F.max(size("hashes")).alias("n_lines"))
    dropped_positions = coalesce("dropped", array().cast("array<int>"))
    return line_counts.join(dropped, "row", "left").select(
        "row.*",
        col("n_lines").cast("long"),
        size(dropped_positions).cast("long").alias("n_dropped"),
        _get_kept_line_ranges(dropped_positions, col("n_lines")).alias("keep"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter ``text`` to the lines kept by :func:`compute_keep_bitmaps`, joined by line feeds.

    Adds ``n_lines`` (the original count) and ``n_dropped``. Rows without a bitmap keep all lines.
    """
    bitmap_col = get_unused_column_name(docs, "bitmap")
    changes = bitmaps.filter(col("n_dropped") > 0).select(
        struct(struct("doc_id", "text_hash").alias("row"), "n_dropped", "keep").alias(
            bitmap_col
        )
    )
    bitmap = col(bitmap_col)
    lines = split(sanitize_text(), "\n")

    def join_kept_lines(all_lines: Column) -> Column:
        runs = transform(
            bitmap["keep"],
            lambda run: F.slice(all_lines, run["start"] + 1, run["length"]),
        )
        return array_join(flatten(runs), "\n")

    # Wrap in a single-element array so that the text is split once rather than once per run.
    deduplicated_text = transform(array(lines), join_kept_lines)[0]
    output_columns = {
        "text": when(bitmap.isNull(), sanitize_text()).otherwise(deduplicated_text),
        "n_lines": size(lines).cast("long"),
        "n_dropped": zeroifnull(bitmap["n_dropped"]),
    }
    return (
        docs.join(changes, build_row_key() == bitmap["row"], "left")
        .withColumns(output_columns)
        .drop(bitmap_col)
    )


def drop_repeated_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Return every row of ``docs``, removing lines that also appear in a smaller ``doc_id``.

    See :func:`compute_keep_bitmaps` for the matching rules. Null text becomes an empty string,
    duplicate rows get identical results, empty input gives empty output, and existing ``n_lines``
    and ``n_dropped`` columns are overwritten.
    """
    return apply_bitmaps(docs, store(compute_keep_bitmaps(docs, min_length)))


def _find_duplicate_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return the occurrences of each line outside the first document that contains it.

    A line may appear in most documents, so the key is salted by ``doc_id`` to avoid skew. Only the
    first document in each salt bucket is passed to the second, global ranking stage.
    """
    n_salt_buckets = shuffle_partitions(occurrences.sparkSession)
    salted = occurrences.withColumn("stripe", pmod(F.hash("doc_id"), n_salt_buckets))
    local_flags = store(
        _flag_first_document(salted, "line_hash", "stripe").drop("stripe")
    )
    global_flags = _flag_first_document(local_flags.filter("is_first"), "line_hash")
    return local_flags.unionByName(global_flags).filter(~col("is_first"))


def _flag_first_document(occurrences: DataFrame, *keys: str) -> DataFrame:
    """Range-partition by ``keys``, sort by document and position, and flag each key's first document."""
    window = Window.partitionBy(*keys).orderBy(asc_nulls_last("doc_id"), "position")
    first_doc_id = first("doc_id").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned = occurrences.repartitionByRange(*keys)
    return partitioned.withColumn("is_first", col("doc_id").eqNullSafe(first_doc_id))


def _get_kept_line_ranges(dropped_positions: Column, n_lines: Column) -> Column:
    """Return the ``(start, length)`` line ranges between the sorted ``dropped_positions``."""
    runs = zip_with(
        array_prepend(dropped_positions, -1),
        array_append(dropped_positions, n_lines),
        lambda a, b: struct((a + 1).alias("start"), (b - a - 1).alias("length")),
    )
    return F.filter(runs, lambda run: run["length"] > 0)
