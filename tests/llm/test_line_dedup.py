"""Test line deduplication against a reference that maps each line to the first document containing it."""

import math
import random
import re

from tallyhouse.llm import line_dedup
from tests.compare import (
    as_multiset,
    largest_task_share,
    get_physical_plan,
    collect_rows,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents_frame,
    documents_from_texts,
    with_conflicting_columns,
)


def brute_force(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    split_docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").split("\n"))
        for doc_id, text in rows
    ]
    min_rank = {}
    for _, rank, lines in split_docs:
        for line in lines:
            min_rank[normalize(line)] = min(rank, min_rank.get(normalize(line), rank))
    for doc_id, rank, lines in split_docs:
        kept_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or min_rank[normalize(line)] == rank
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def test_keeps_duplicate_lines_only_in_first_document(spark, as_on_a_cluster):
    rng = random.Random(1)
    lines = ["", "nine char", "ten chars!", "\xa0ten chars!"]
    lines += ["É" * 9, "Écoles d'ART", "écoles d'art"]
    lines += [f"Line number {n}" for n in range(150)]

    def random_line_variant():
        convert_case = rng.choice([str, str.upper, str.lower])
        line = convert_case(rng.choice(lines[: rng.choice([7, 157])]))
        return rng.choice(["", " ", "\t\x0b"]) + line + rng.choice(["", "\r", " \x0c"])

    rows = [
        (n, "\n".join(random_line_variant() for _ in range(n % 9)))
        for n in range(200, 10, -1)
    ]
    rows += [*EDGE_CASE_ROWS, (9, LONG_TEXT.replace("w2 ", "changed "))]
    docs = with_conflicting_columns(
        documents_frame(spark, rows), "bitmap", "row", "keep", "n_lines"
    )
    deduplicated_df = line_dedup.drop_repeated_lines(docs)
    assert as_multiset(
        deduplicated_df.select("doc_id", "text", "n_lines", "n_dropped")
    ) == as_multiset(brute_force(rows))
    assert (
        deduplicated_df.columns == [*docs.columns, "n_dropped"]
        and deduplicated_df.first().bitmap == "kept"
    )


def test_bitmaps_run_length_encode_kept_lines(spark):
    shared_line = "a line that is shared"
    docs = documents_from_texts(
        spark,
        [
            f"{shared_line}\n{shared_line}",
            f"a\nb\n{shared_line}\n{shared_line}\nc",
            shared_line,
        ],
    )
    bitmaps = line_dedup.compute_keep_bitmaps(docs)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(bitmaps))
    assert sorted(collect_rows(bitmaps.drop("text_hash"))) == [
        (0, 2, 0, [(0, 2)]),
        (1, 5, 2, [(0, 2), (4, 1)]),
        (2, 1, 1, []),
    ]


def test_line_in_every_document_does_not_cause_skew(
    spark, as_on_a_cluster, monkeypatch
):
    task_shares, original_store = [], line_dedup.store

    def store_spy(df):
        task_shares.append(largest_task_share(df))
        return original_store(df)

    monkeypatch.setattr(line_dedup, "store", store_spy)
    docs = spark.range(0, 4000, 1, 8).selectExpr(
        "id AS doc_id", "'the very same line' AS text"
    )
    assert line_dedup.drop_repeated_lines(docs).where("text != ''").count() == 1
    assert max(task_shares) < 0.3


def test_empty_input_returns_no_rows(spark):
    assert line_dedup.drop_repeated_lines(documents_frame(spark, [])).collect() == []
