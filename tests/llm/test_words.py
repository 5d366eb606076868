"""Test vectorised word splitting against a regex-based reference implementation."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, repeat

from tallyhouse.llm import blocks
from tallyhouse.llm.corpus import sanitize_text
from tallyhouse.llm.words import (
    SPLIT_ON_WHITESPACE,
    SPLIT_ON_WHITESPACE_AND_SYMBOLS,
    HashedWords,
)
from tests.compare import collect_rows

PATTERNS = {
    SPLIT_ON_WHITESPACE: r"[^\x20\x09-\x0D]+",
    SPLIT_ON_WHITESPACE_AND_SYMBOLS: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}
TEXT_FRAGMENTS = st.sampled_from([*"aAb1Éé.\0 \n\x0b\x1c\xa0", "abcdefgh"])
TEXTS = st.lists(st.lists(TEXT_FRAGMENTS, max_size=20).map("".join), max_size=6)


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS, st.sampled_from(list(PATTERNS)), st.integers(1, 5), st.booleans())
def test_shingle_hashes_are_equal_iff_words_are_equal(
    texts, split_mode, width, keep_short
):
    expected = []
    for text in texts:
        words = re.findall(PATTERNS[split_mode], text.encode().lower().decode())
        shingles = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        expected.append(shingles or ([tuple(words)] if words and keep_short else []))

    sliced = pa.array(["before", *texts], pa.string())[1:]
    hashes, offsets = HashedWords(sliced, split_mode).shingles(width, keep_short)
    assert list(offsets[1:] - offsets[:-1]) == [len(shingles) for shingles in expected]
    all_shingles = sum(expected, [])
    assert (
        len(set(zip(hashes.tolist(), all_shingles)))
        == len(set(hashes.tolist()))
        == len(set(all_shingles))
    )


def test_computed_columns_stay_aligned_with_rows_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 50)
    df = spark.range(200).withColumn(
        "text", repeat(lit("x"), (col("id") % 70).cast("int"))
    )

    def compute_text_and_block_sizes(texts):
        return [len(text) for text in texts.to_pylist()], [len(texts)] * len(texts)

    result = blocks.with_computed_columns(
        df, sanitize_text(), compute_text_and_block_sizes, "n bigint, n_rows int"
    ).collect()
    assert [row.n for row in result] == [i % 70 for i in range(200)]
    assert max(row.n_rows for row in result) < 15


def test_invalid_bytes_become_replacement_characters(spark):
    df = spark.sql("SELECT cast(x'61ff62' AS string) AS text")
    assert collect_rows(df.select(sanitize_text())) == [("a\ufffdb",)]
