"""Split CSV files into numbered records, preserving the raw text of each.

A records DataFrame has ``file_name``, ``record_no`` (0 is the header) and ``record``, the text
without its line terminator. Spark's CSV source cannot provide this: it silently drops empty
records, lets an unclosed quote consume subsequent records, and cannot split multiline files.

Lines are merged only if they form a well-formed record with no missing fields; any other line is
its own record. If a line could either end one multiline record or start the next, the later record
takes precedence and the earlier one is treated as truncated. Records are therefore matched from
the end of the file, by running the regex on the reversed text. This works because well-formed CSV
is still well formed when reversed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    decode,
    desc,
    every,
    floor,
    lag,
    last,
    least,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    row_number,
    size,
    some,
    sort_array,
    struct,
    substr,
    when,
    zeroifnull,
)

from tallyhouse.operators.skew import Lookup
from tallyhouse.sources.csv_format import FIELD, QUOTED_FIELD, charset, record_pattern
from tallyhouse.sources.scratch import checkpoint

# Files up to this size are each parsed in a single task, without a shuffle.
MAX_WHOLE_FILE_BYTES = 32 * 1024**2

# Larger files are parsed in parallel, in chunks of up to this many lines, with identical results.
MAX_CHUNK_LINES = 10_000

ORIGIN_TYPE = "struct<name string, first long, last long>"

# A multiline record spans from one odd-quote line (a line with an odd number of quotes) to the
# next. In reversed text, a chunk's head runs through its first odd-quote line and its tail starts
# at its last one. Chunks are stored in the "stretch" column as (block, index).
_LINE = r"[^\n]*+"
_PAIRED_QUOTES = r'[^"\n]*+(?:"[^"\n]*+"[^"\n]*+)*+'
_ODD_QUOTE_LINE = rf'{_PAIRED_QUOTES}"[^"\n]*+\n'
_EVEN_QUOTE_LINES = rf"(?:{_PAIRED_QUOTES}\n)*+"
_TAIL = rf"{_ODD_QUOTE_LINE}{_EVEN_QUOTE_LINES}\z"

_CHUNK_KEYS = ["file_name", "stretch"]


def read_records(
    spark: SparkSession,
    path: str | list[str],
    encoding: str,
    n_fields: int,
    origin: Callable[[Column], Column] | None = None,
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    stretch_lines: int = MAX_CHUNK_LINES,
) -> DataFrame:
    """Recursively read the records of all files under one or more paths.

    If a file is a fragment of a larger source file, ``origin`` maps its path to
    ``(name, first, last)``: the source file's name and the fragment's record range within it.
    """
    record_regex = rf"\r?{record_pattern(n_fields)}(?:,{FIELD})*+"
    is_small = col("_metadata.file_size") <= max_whole_file_bytes
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    texts_df = _read_whole_files(files_df.filter(is_small), encoding)
    if (
        not list_files(spark, path)
        .filter(col("length") > max_whole_file_bytes)
        .isEmpty()
    ):
        lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).filter(
            ~is_small
        )
        texts_df = texts_df.union(
            _realign_chunks(
                _chunk_lines(lines_df, encoding, stretch_lines), record_regex, n_fields
            )
        )
    return _extract_numbered_records(texts_df, record_regex, origin)


def list_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """List each data file's ``path``, ``modificationTime`` and ``length`` without reading it."""
    return spark.read.load(path, format="binaryFile", recursiveFileLookup=True).drop(
        "content"
    )


def _read_whole_files(files_df: DataFrame, encoding: str) -> DataFrame:
    """Return ``(file_name, text, first_no)``, with each text reversed, then newline-terminated."""
    text = col("text")
    reversed_text = substr(reverse(text), when(text.endswith("\n"), 2).otherwise(1))
    terminated_text = when(text != "", concat(reversed_text, lit("\n")))
    texts_df = files_df.select(_file_name(), _decode_value(encoding).alias("text"))
    return texts_df.select(
        "file_name",
        terminated_text.alias("text"),
        lit(0).cast("long").alias("first_no"),
    )


def _chunk_lines(lines_df: DataFrame, encoding: str, stretch_lines: int) -> DataFrame:
    """Group each file block's lines into reversed text chunks of up to ``stretch_lines`` lines."""
    block_window = Window.partitionBy("file_name", "block").orderBy("position")
    reversed_lines = sort_array(collect_list(struct("position", "line")), asc=False)
    return checkpoint(
        lines_df.select(
            _file_name(),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("position"),
            concat(reverse(_decode_value(encoding)), lit("\n")).alias("line"),
        )
        .withColumn(
            "index", floor((row_number().over(block_window) - 1) / stretch_lines)
        )
        .groupBy("file_name", "block", "index")
        .agg(array_join(reversed_lines["line"], "").alias("text"))
        .select("file_name", struct("block", "index").alias("stretch"), "text")
    )


def _realign_chunks(
    chunks_df: DataFrame, record_regex: str, n_fields: int
) -> DataFrame:
    """Move each record that spans chunks into the chunk where its match starts.

    The result has the same schema as that of :func:`_read_whole_files`.
    """
    with_owner_df = Lookup(
        _find_record_start_chunks(chunks_df, record_regex, n_fields), _CHUNK_KEYS
    ).join(chunks_df, "left")
    text = col("text")
    is_continuation = col("owner").isNotNull()
    heads = sort_array(
        collect_list(struct("stretch", _chunk_head(text).alias("head"))), asc=False
    )
    moved_heads_df = (
        with_owner_df.filter(is_continuation)
        .groupBy("file_name", "owner")
        .agg(array_join(heads["head"], "").alias("taken"))
        .withColumnRenamed("owner", "stretch")
    )
    remaining_text = when(is_continuation, _after_chunk_head(text)).otherwise(text)
    realigned_df = (
        Lookup(moved_heads_df, _CHUNK_KEYS)
        .join(with_owner_df, "left")
        .select(*_CHUNK_KEYS, concat_ws("", remaining_text, "taken").alias("text"))
    )

    file_window = Window.partitionBy("file_name").orderBy("stretch")
    offsets_df = realigned_df.select(
        *_CHUNK_KEYS, size(_split_records(text, record_regex)).alias("n")
    ).select(*_CHUNK_KEYS, (F.sum("n").over(file_window) - col("n")).alias("first_no"))
    return (
        Lookup(offsets_df, _CHUNK_KEYS)
        .join(realigned_df)
        .select("file_name", "text", "first_no")
    )


def _find_record_start_chunks(
    chunks_df: DataFrame, record_regex: str, n_fields: int
) -> DataFrame:
    """Map each chunk whose head continues a record to the ``owner`` chunk where that record starts.

    Such a record consists of the tail of one chunk, any number of chunks with no odd-quote line,
    and the head of the next. Each fragment is validated in place, so text is only shuffled for
    confirmed matches. Whether a tail can start a record may depend on whether the same chunk's head
    ended one, so both cases are evaluated in parallel and then resolved in sequence along the file.
    """
    text = col("text")
    has_odd_quote_line = col("has_odd")
    opening_quote = lit('"')
    closing_quote = lit('"\n')

    def count_delimiters(fragment: Column) -> Column:
        delimiters = regexp_replace(fragment, rf'{QUOTED_FIELD}|[^",]++', "")
        is_well_formed = fragment.rlike(rf"\A\r?{FIELD}(?:,{FIELD})*+\n\z")
        return when(is_well_formed, length(delimiters))

    def has_unmatched_tail(lines: Column) -> Column:
        return ~lines.rlike(rf"\A(?:{record_regex}\n|(?!{_TAIL}){_LINE}\n)*+\z")

    tail = regexp_extract(text, rf"\A(?:(?!{_TAIL}){_LINE}\n)*+({_TAIL})", 1)
    chunk_stats_df = chunks_df.withColumn(
        "has_odd", ~text.rlike(rf"\A{_EVEN_QUOTE_LINES}\z")
    ).select(
        *_CHUNK_KEYS,
        has_odd_quote_line,
        count_delimiters(
            concat_ws(
                "",
                opening_quote,
                _chunk_head(text),
                when(~has_odd_quote_line, closing_quote),
            )
        ).alias("in_head"),
        count_delimiters(concat(tail, closing_quote)).alias("in_tail"),
        has_unmatched_tail(text).alias("free_anyway"),
        (~has_odd_quote_line | has_unmatched_tail(_after_chunk_head(text))).alias(
            "free_after_head"
        ),
    )

    preceding_window = _reverse_chunk_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    start_chunk = last(
        when(has_odd_quote_line, struct("stretch", "in_tail")), ignorenulls=True
    ).over(preceding_window)
    span_window = Window.partitionBy("file_name", "start")
    has_enough_fields = (
        col("start.in_tail") + F.sum("in_head").over(span_window) >= n_fields - 1
    )
    is_closed = every(col("in_head").isNotNull()).over(span_window) & some(
        has_odd_quote_line
    ).over(span_window)
    is_valid_record = coalesce(is_closed & has_enough_fields, lit(False))
    state_if_open = when(col("fits"), col("free_after_head")).otherwise(
        col("free_anyway")
    )
    candidates_df = chunk_stats_df.withColumn("start", start_chunk).withColumn(
        "fits", is_valid_record
    )
    return (
        _with_open_quote_state(
            candidates_df, col("free_anyway").cast("int"), state_if_open.cast("int")
        )
        .withColumn(
            "continues", col("fits") & lag("open").over(_reverse_chunk_window())
        )
        .filter("continues")
        .select(*_CHUNK_KEYS, col("start.stretch").alias("owner"))
    )


def _with_open_quote_state(
    chunks_df: DataFrame, state_if_closed: Column, state_if_open: Column
) -> DataFrame:
    """Add the ``open`` flag, given each chunk's state (0 or 1) for either state of the previous."""
    # Each chunk resets, preserves or flips the state, so count the flips since the last reset.
    flips = col("flips")
    reset_offset = last(
        when(state_if_closed == state_if_open, state_if_closed - flips),
        ignorenulls=True,
    )
    with_flips_df = chunks_df.withColumn(
        "flips", count_if(state_if_closed > state_if_open).over(_reverse_chunk_window())
    )
    return with_flips_df.withColumn(
        "open",
        (zeroifnull(reset_offset.over(_reverse_chunk_window())) + flips) % 2 == 1,
    )


def _extract_numbered_records(
    texts_df: DataFrame, record_regex: str, origin: Callable[[Column], Column] | None
) -> DataFrame:
    null_origin = lit(None).cast(ORIGIN_TYPE)
    source = (origin(col("file_name")) if origin else null_origin).alias("source")
    records_df = texts_df.select("*", source).select(
        "file_name",
        "source",
        "first_no",
        posexplode(reverse(_split_records(col("text"), record_regex))),
    )
    record_no = col("first_no") + col("pos")
    reversed_record = col("col")
    source_record_no = when(
        record_no > 0, least(col("source.first") + record_no - 1, "source.last")
    )
    without_cr = when(reversed_record.startswith("\r"), substr(reversed_record, lit(2)))
    return records_df.select(
        coalesce("source.name", "file_name").alias("file_name"),
        coalesce(source_record_no, record_no).alias("record_no"),
        reverse(without_cr.otherwise(reversed_record)).alias("record"),
    )


def _split_records(text: Column, record_regex: str) -> Column:
    # Fast path: a line with balanced quotes is the common case and much faster to match whole.
    return regexp_extract_all(
        text, lit(rf"({_PAIRED_QUOTES}|{record_regex}|{_LINE})\n"), 1
    )


def _chunk_head(text: Column) -> Column:
    """Return the lines up to and including the first odd-quote line, or all if there is none."""
    return regexp_extract(text, rf"\A{_EVEN_QUOTE_LINES}(?:{_ODD_QUOTE_LINE})?", 0)


def _after_chunk_head(text: Column) -> Column:
    return substr(text, length(_chunk_head(text)) + 1)


def _reverse_chunk_window() -> WindowSpec:
    return Window.partitionBy("file_name").orderBy(desc("stretch"))


def _file_name() -> Column:
    return col("_metadata.file_path").alias("file_name")


def _decode_value(encoding: str) -> Column:
    return decode(col("value").cast("binary"), charset(encoding))
