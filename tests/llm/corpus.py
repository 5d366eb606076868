"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

import os
import random

import pyarrow.parquet as pq

from tests.samples import make_frame

DOCUMENT_SCHEMA = "doc_id bigint, text string"

LONG_TEXT = "\n".join(
    " ".join(f"w{i * j % 9973}" for j in range(60)) + "." for i in range(1500)
)

# Nulls in both columns, blank and very long texts, a duplicate row, and two texts sharing an ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One line that comes in a repeated row.\nAnd a second line."),
    (4, "One line that comes in a repeated row.\nAnd a second line."),
    (
        5,
        "ÉCOLE Straße İ 東京タワー 🎁\u00a0e\u0301 \x00 \x1f\x85 <|endoftext|> it's 2024!",
    ),
    (6, LONG_TEXT),
    (7, "x" * 30_000),
    (8, "the first of two texts"),
    (8, "And a second line.\nunder the same id"),
    (None, "a row without an id\nAnd a second line."),
]


def documents_frame(spark, rows):
    return make_frame(spark, rows, DOCUMENT_SCHEMA)


def documents_from_texts(spark, texts):
    return documents_frame(spark, list(enumerate(texts)))


def with_conflicting_columns(df, *names):
    """Add a column for each of ``names``, a column with a dot in its name, and a map column."""
    extra_exprs = [f"'kept' AS `{name}`" for name in (*names, "a.b")]
    return df.selectExpr("*", *extra_exprs, "map(1, 2) AS settings")


def random_text(rng, n_words, vocab_size=5000):
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def random_edge_case_texts(n_texts, seed=1):
    """Generate random texts from edge-case characters."""
    rng = random.Random(seed)
    fragments = [
        *"aaeetTnn  \n\t\r.,'s1É東🎁\u00a0\u0301\x1c\x85\u2028",
        "the",
        "'ll",
        "  ",
        "aaaa",
    ]
    return [
        "".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(n_texts)
    ]


def sample_rows(data_dir, table):
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


def vocabulary_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
