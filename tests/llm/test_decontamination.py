"""Test benchmark decontamination against a brute-force sliding-window search."""

import random
import re

import pytest

from tallyhouse.llm import decontamination
from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
from tests.compare import as_multiset
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents_frame,
    random_text,
    with_conflicting_columns,
)
from tests.samples import make_frame

ITEM_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force(rows, items, containment=1.0):
    def is_match(window, candidate):
        width = min(3, len(window))
        offsets = range(len(window) - width + 1)
        if containment == 1:
            return window == candidate
        n_shared = sum(
            window[i : i + width] == candidate[i : i + width] for i in offsets
        )
        return n_shared >= containment * len(offsets)

    windows = [
        (item_id, words[start : start + 13])
        for item_id, words in ((item_id, split_words(text)) for item_id, text in items)
        for start in range(max(len(words) - 12, min(len(words), 1)))
    ]
    for doc_id, text in rows:
        words, hit_positions, matched_ids = split_words(text), set(), set()
        for item_id, window in windows:
            for start in range(len(words) - len(window) + 1):
                if is_match(window, words[start : start + len(window)]):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), frozenset(hit_positions), tuple(
            sorted(matched_ids - {None})
        ), is_contaminated


def summarize_matches(matches_df):
    for row in matches_df.collect():
        hit_positions = [
            position for start, stop in row.spans for position in range(start, stop)
        ]
        assert row.n_hit == len(hit_positions) == len(set(hit_positions))
        yield row.doc_id, row.n_words, frozenset(hit_positions), tuple(
            row.item_ids
        ), row.contaminated


def make_contaminated_corpus(seed):
    rng = random.Random(seed)
    items = [(n, random_text(rng, n, 40)) for n in (1, 2, 3, 5, 12, 13, 14, 30)]
    items += [(50, "w1 " * 20), (51, items[-1][1]), items[3]]
    rows = []
    for doc_id in range(120):
        words = rng.choice(items)[1].split()
        words = words[rng.choice([0, 0, 1, 5]) :][: rng.choice([12, 13, 40])]
        if words and doc_id % 3 == 0:
            words[rng.randrange(len(words))] = "changed"
        passage = rng.choice([" ", ",\n", "--"]).join(words).upper()
        padding = [random_text(rng, rng.choice([0, 1, 60]), 40) for _ in range(2)]
        rows.append(
            (doc_id, f"{padding[0]} {passage} {padding[1]} " * rng.randint(1, 2))
        )
    return rows, items


@pytest.mark.parametrize("containment", [1.0, 0.7])
def test_contamination_matches_brute_force(spark, containment):
    rows, items = make_contaminated_corpus(seed=1)
    docs = documents_frame(spark, rows)
    benchmark = make_frame(spark, items, ITEM_SCHEMA)
    result = find_contamination(docs, benchmark, min_containment=containment)
    assert as_multiset(summarize_matches(result)) == as_multiset(
        brute_force(rows, items, containment)
    )


def test_handles_benchmark_exceeding_broadcast_and_filter_limits(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_CELLS", 1)
    rows, items = make_contaminated_corpus(seed=2)
    result = find_contamination(
        documents_frame(spark, rows), make_frame(spark, items, ITEM_SCHEMA)
    )
    assert as_multiset(summarize_matches(result)) == as_multiset(
        brute_force(rows, items)
    )


def test_handles_edge_cases_and_overlap_of_exactly_five_percent(spark):
    rows = [*EDGE_CASE_ROWS, (20, "needle" + " hay" * 19), (21, "needle" + " hay" * 20)]
    items = [
        (1, None),
        (2, "?!"),
        (None, "second line"),
        (3, "Needle."),
        (4, LONG_TEXT[-90:]),
    ]
    docs = with_conflicting_columns(
        documents_frame(spark, rows), "row", "token", "n_words", "item_id"
    )
    benchmark = with_conflicting_columns(
        make_frame(spark, items, ITEM_SCHEMA), "phrase", "doc_id"
    )
    assert as_multiset(
        summarize_matches(find_contamination(docs, benchmark))
    ) == as_multiset(brute_force(rows, items))

    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 2, 3, 5, 6, 7, 8, 21]


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    result = find_contamination(
        documents_frame(spark, rows), make_frame(spark, items, ITEM_SCHEMA)
    )
    assert list(summarize_matches(result)) == list(brute_force(rows, items))
