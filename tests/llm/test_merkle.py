"""Test Merkle fingerprints against a pure Python reference implementation."""

import random
import re
from hashlib import sha256

from pyspark.sql.functions import col

from tallyhouse.llm import merkle
from tests.compare import get_physical_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents_frame,
    random_edge_case_texts,
    documents_from_texts,
    random_text,
    with_conflicting_columns,
)
from tests.samples import make_frame

VERSIONS_SCHEMA = "old string, new string"


def reference_merkle_root(text):
    def digest(level, children):
        return sha256(" ".join([level, *children]).encode()).hexdigest()

    sections = [[]]
    for line in text.split("\n"):
        sentences = re.findall("[^.!?。]+[.!?。]*|[.!?。]+", line)
        sections[-1].append(
            digest("paragraph", [digest("sentence", [s]) for s in sentences])
        )
        if not line or sections[-1][-1][0] in "01":
            sections.append([])
    return digest(
        "root", [digest("section", paragraphs) for paragraphs in sections if paragraphs]
    )


def test_roots_are_equal_iff_texts_are_equal(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            ["a\n", "\na", "a", "a. b", "a.\n b", "\n", *random_edge_case_texts(200)]
        ),
    ]
    docs = with_conflicting_columns(documents_frame(spark, rows), "fingerprint")
    fingerprinted_df = merkle.with_fingerprints(docs)
    roots = [
        root
        for (root,) in fingerprinted_df.select(
            merkle.get_root_digest(col("fingerprint"))
        ).collect()
    ]
    assert roots == [reference_merkle_root(text or "") for _, text in rows]
    assert len(set(roots)) == len({text or "" for _, text in rows})
    assert merkle.with_fingerprints(documents_frame(spark, [])).collect() == []


def test_similarity_decreases_with_edited_fraction(spark):
    rng = random.Random(1)
    lines = [f"{random_text(rng, 8)}. {random_text(rng, 8)}." for _ in range(80)]
    pairs = [
        ("\n".join(lines[:40]), "\n".join(lines[n : 40 + n])) for n in (0, 1, 20, 40)
    ]
    old, new = (merkle.compute_fingerprint(col(name)) for name in ("old", "new"))
    similarities = make_frame(spark, pairs, VERSIONS_SCHEMA).select(
        merkle.compute_fingerprint_similarity(old, new)
    )
    identical, near_duplicate, half_overlap, disjoint = (
        value for (value,) in similarities.collect()
    )
    assert (
        identical == 1 > near_duplicate > 0.9
        and 0.4 < half_overlap < 0.55
        and disjoint == 0
    )


def test_locate_edits_reports_removed_and_added_lines(spark):
    old = [f"Paragraph number {n}." for n in range(100)]
    new = [
        *old[:10],
        "An inserted one.",
        *old[10:50],
        "A changed one.",
        *old[51:90],
        *old[91:],
    ]
    rows = [("\n".join(old), "\n".join(new)), (None, ""), ("a", None)]
    versions = with_conflicting_columns(
        make_frame(spark, rows, VERSIONS_SCHEMA), "unchanged"
    )
    result = merkle.locate_edits(versions, "old", "new")
    assert collect_rows(result.select("unchanged", "removed_lines", "added_lines")) == [
        (False, [50, 90], [10, 51]),
        (True, [], []),
        (False, [0], [0]),
    ]


def test_insertion_preserves_other_section_digests(spark):
    lines = [f"Paragraph number {n}." for n in range(200)]
    docs = documents_from_texts(spark, ["\n".join(lines), "\n".join(["New.", *lines])])
    digests = docs.select(merkle.merkle_tree(col("text"))["sections"]["digest"])
    before, after = (set(row[0]) for row in digests.collect())
    assert len(before) > 10 and len(before - after) <= 1


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark):
    fingerprinted_df = merkle.with_fingerprints(
        spark.range(3).selectExpr("string(id) AS text")
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(fingerprinted_df))
