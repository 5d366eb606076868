"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tallyhouse.llm import candidate_groups
from tallyhouse.llm.jaccard_join import (
    count_links,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tallyhouse.llm.segments import SimilarityScheme
from tests.compare import as_multiset
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents_frame,
    random_text,
    with_conflicting_columns,
)


def brute_force(rows, width, threshold):
    return [row[:3] for row in brute_force_with_links(rows, width, threshold)]


def brute_force_with_links(rows, width, threshold):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingle_sets.append({tuple(words[i : i + width]) for i in starts})
    groups = [{i} for i in range(len(rows))]
    min_similarity = Fraction(str(threshold))
    n_links = [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[i] & shingle_sets[j])
        if n_shared and n_shared >= min_similarity * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - n_shared
        ):
            n_links[i] += 1
            n_links[j] += 1
            merged = groups[i] | groups[j]
            for member in merged:
                groups[member] = merged
    ids_by_group = [
        [rows[i][0] for i in group if rows[i][0] is not None] for group in groups
    ]
    component_ids = [min(member_ids, default=None) for member_ids in ids_by_group]
    return list(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingle_sets),
            component_ids,
            n_links,
        )
    )


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def make_near_duplicate_clusters(seed):
    """Generate clusters of texts of varying length, with similarities above and below any threshold.

    Some clusters form long chains of transitive matches.
    """
    rng, texts = random.Random(seed), []
    passage = random_text(rng, 30)
    for n_words in [*range(1, 30), *range(30, 260, 9)]:
        text = random_text(rng, n_words, rng.choice([4, 5000])) + rng.choice(
            ["", f" {passage}"]
        )
        for _ in range(rng.randint(2, 9)):
            texts.append(
                apply_random_edits(text, rng, rng.randint(0, 1 + n_words // 35))
            )
            text = rng.choice(
                [text, texts[-1], f"{text} {random_text(rng, 1 + n_words // 7)}"]
            )
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


def find_duplicate_groups(spark, rows, width, threshold):
    return find_near_duplicate_groups(
        documents_frame(spark, rows), width, threshold
    ).drop("text_hash")


@pytest.mark.parametrize(("width", "threshold"), [(4, 0.85), (5, 0.8), (1, 0.5)])
def test_connected_components_match_brute_force(spark, width, threshold):
    rows = make_near_duplicate_clusters(seed=width)
    assert as_multiset(
        find_duplicate_groups(spark, rows, width, threshold)
    ) == as_multiset(brute_force(rows, width, threshold))


def test_splitting_large_groups_preserves_cross_cell_links(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(candidate_groups, "CELL_WEIGHT", 12_000)
    rng = random.Random(3)
    dense_template = random_text(rng, 120)
    sparse_template = random_text(rng, 60)
    texts = [
        apply_random_edits(dense_template, rng, rng.choice([0, 1, 1, 3]))
        for _ in range(150)
    ]
    # These texts are sparsely linked, so two rounds of random partitioning cannot connect them all.
    texts += [
        f"{sparse_template} {random_text(rng, 7, 2)} {random_text(rng, 3)}"
        for _ in range(120)
    ]
    rows = list(enumerate(texts))
    assert as_multiset(find_duplicate_groups(spark, rows, 4, 0.85)) == as_multiset(
        brute_force(rows, 4, 0.85)
    )


def test_template_variants_avoid_pairwise_comparison(spark, monkeypatch):
    row_counts = []
    original_links = candidate_groups._links

    def links_spy(cells, scheme):
        row_counts.append(cells.count())
        return original_links(cells, scheme)

    monkeypatch.setattr(candidate_groups, "CELL_WEIGHT", 20_000)
    monkeypatch.setattr(candidate_groups, "_links", links_spy)
    template = [f"t{n}" for n in range(60)]
    variants = [
        [*template[: 5 + n % 50], f"own{n}", *template[6 + n % 50 :]]
        for n in range(1000)
    ]
    shared_prefix_docs = [
        [*(f"f{i}" for i in range(60)), *(f"{n}-{i}" for i in range(6))]
        for n in range(500)
    ]
    result = find_duplicate_groups(
        spark,
        list(enumerate(map(" ".join, [*variants, template, *shared_prefix_docs]))),
        4,
        0.85,
    )
    assert {row.component_id for row in result.collect()} == {0, *range(1001, 1501)}
    assert max(row_counts) < 15_000


def test_handles_edge_cases_and_similarity_equal_to_threshold(spark):
    words = [f"t{i}" for i in range(23)]
    rows = [
        *EDGE_CASE_ROWS,
        (9, f"{LONG_TEXT.upper()} and a new end"),
        (10, "THE  first of\ttwo texts"),
        (11, "a row without an id And a second line."),
        (20, " ".join(words)),
        (21, " ".join(words[:20])),
        (22, " ".join(words[4:])),
    ]
    docs = with_conflicting_columns(
        documents_frame(spark, rows), "row", "size", "node", "component_id"
    )
    result = as_multiset(find_near_duplicate_groups(docs, 4, 0.85).drop("text_hash"))
    assert result == as_multiset(brute_force(rows, 4, 0.85))
    assert result >= as_multiset([(1, 0, 1), (2, 0, 2), (10, 2, 8), (None, 6, 11)])
    assert result >= as_multiset([(21, 17, 20), (22, 16, 22)])


def test_links_are_counted_once_across_stripes_and_exact_duplicates(spark, monkeypatch):
    monkeypatch.setattr(candidate_groups, "CELL_WEIGHT", 12_000)
    rng = random.Random(4)
    template = random_text(rng, 120)
    variants = [
        apply_random_edits(template, rng, rng.choice([0, 1, 1, 3])) for _ in range(80)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *make_near_duplicate_clusters(seed=6),
        *enumerate(variants, 1000),
    ]
    docs = with_conflicting_columns(
        documents_frame(spark, rows), "n_links", "n_copies", "digest"
    )
    result = count_links(docs, 4, 0.85).drop("text_hash")
    assert as_multiset(result) == as_multiset(brute_force_with_links(rows, 4, 0.85))


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (3, "a b c"),
        (2, "A b  c"),
        (2, "A b  c"),
        (4, None),
        (5, ""),
        (6, "other"),
    ]
    docs = with_conflicting_columns(documents_frame(spark, rows), "row")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert as_multiset(deduplicated_df.select("doc_id", "row")) == as_multiset(
        (n, "kept") for n in (2, 4, 5, 6)
    )


def test_empty_input_returns_no_groups(spark):
    assert find_duplicate_groups(spark, [], 5, 0.8).collect() == []
    assert count_links(documents_frame(spark, [])).collect() == []


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.85, 1])
def test_similar_sizes_share_a_band_with_enough_probes(threshold):
    scheme = SimilarityScheme(1, threshold)
    for small_size in range(1, 300):
        for large_size in range(small_size, int(small_size / scheme.threshold) + 1):
            small_band = scheme.bands(small_size)[0]
            (large_band,) = (
                band
                for band in scheme.bands(large_size)
                if band.band == small_band.band
            )
            max_difference = (
                (small_size + large_size)
                * (1 - scheme.threshold)
                / (1 + scheme.threshold)
            )
            assert max_difference < min(small_band.n_probes, large_band.n_probes)
            assert (
                max(small_band.n_probes, large_band.n_probes)
                < small_band.n_segments
                == large_band.n_segments
            )
