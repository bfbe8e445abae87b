"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import re
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction
from itertools import combinations

import pytest

from fareloom.llm import jaccard, queries
from fareloom.llm.expected import JACCARD_GROUPS_SQL
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    random_text,
)
from tests.support import compare


def _make_corpus():
    """Build similar texts of varied sizes, a large near-threshold cluster, an edit chain, duplicates and edge cases."""
    texts = [
        apply_random_edits(random_text(size, size), seed, seed)
        for size in (9, 20, 40, 90, 300, 1500)
        for seed in range(4)
    ]
    texts += [
        apply_random_edits(random_text("crowd", 120), seed, seed % 6)
        for seed in range(300)
    ]
    texts += [random_text("chain", 150)]
    for seed in range(20):
        texts.append(apply_random_edits(texts[-1], seed, 2))
    return [
        *texts,
        *texts[:30],
        "A b",
        "a  B",
        "É b",
        "é b",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


def _brute_force_jaccard(texts, width, threshold):
    sets = []
    for text in texts:
        words = tuple(re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()))
        sets.append(
            {words[pos : pos + width] for pos in range(max(len(words) - width + 1, 1))}
            - {()}
        )
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    scored = (
        (a, b, Fraction(overlap, len(sets[a]) + len(sets[b]) - overlap))
        for a, b, overlap in overlaps
        if overlap
    )
    min_similarity = Fraction(str(threshold))
    return sets, [edge for edge in scored if edge[2] >= min_similarity]


def _connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b, _ in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels


# (shingle width, threshold, size boundary). Boundary cases: cost-based, all sets heavy, some light, nearly all light.
OPTIONS = [(4, 0.85, None), (5, 0.8, 1), (4, 0.85, 16), (2, 0.9, 100)]


@pytest.fixture(scope="module")
def groups(spark):
    """Run the joins concurrently, since each leaves most cores idle on such a small input."""
    docs = documents(spark, _make_corpus())
    with ThreadPoolExecutor() as pool:
        return dict(
            zip(
                OPTIONS,
                pool.map(
                    lambda options: collect_sorted_by_id(
                        jaccard.near_duplicate_groups(docs, *options)
                    ),
                    OPTIONS,
                ),
            )
        )


@pytest.mark.parametrize("width, threshold, boundary", OPTIONS)
def test_groups_match_brute_force_for_any_size_boundary(
    groups, width, threshold, boundary
):
    texts = _make_corpus()
    rows = groups[width, threshold, boundary]
    sets, edges = _brute_force_jaccard(texts, width, threshold)
    assert [row.n_shingles for row in rows] == list(map(len, sets))
    assert [row.component_id for row in rows] == _connected_components(
        len(texts), edges
    )


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark):
    texts = _make_corpus()
    sets, edges = _brute_force_jaccard(texts, 4, 0.85)
    pairs, members = jaccard.find_similar_pairs(
        documents(spark, texts), 4, 0.85, boundary=12
    )
    representatives = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    assert [
        row.representative_id for row in collect_sorted_by_id(members)
    ] == representatives
    expected = [
        (a, b, float(similarity))
        for a, b, similarity in edges
        if (representatives[a], representatives[b]) == (a, b)
    ]
    compare.assert_same_rows(pairs.collect(), expected)


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in [("a", 20), ("a", 17), ("b", 20), ("b", 16)]
    ]
    deduplicated_df = jaccard.drop_near_duplicates(
        documents(spark, texts), shingle_words=1, threshold=0.85
    )
    assert [row.doc_id for row in collect_sorted_by_id(deduplicated_df)] == [0, 2, 3]


def test_pair_matches_when_shared_prefix_tokens_have_different_resolved_clusters(spark):
    """Document 0 is in document 2's cluster. It is resolved in the posting list of "p", document 3 in that of "q"."""
    common, rare, disjoint = (
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in zip("cra", (14, 4, 15))
    )
    texts = [
        f"p q {rare} {common}",
        f"p q {common}",
        f"{rare} {common}",
        f"q {disjoint}",
        disjoint,
    ]
    texts += [f"own{n} {rare} {common}" for n in range(40)]
    texts += [
        " ".join([common, *(f"filler{n}x{k}" for k in range(20))]) for n in range(30)
    ]
    expected = _connected_components(len(texts), _brute_force_jaccard(texts, 1, 0.8)[1])
    rows = collect_sorted_by_id(
        jaccard.near_duplicate_groups(documents(spark, texts), 1, 0.8, boundary=1)
    )
    assert expected[1] == 0 and [row.component_id for row in rows] == expected


def test_size_boundary_increases_while_subsets_are_cheaper_than_scans(spark):
    def choose_boundary(*scan_costs):
        rows = [([0] * length, cost) for length, cost in zip((2, 8, 64), scan_costs)]
        return jaccard.choose_size_boundary(
            spark.createDataFrame(rows, "prefix array<int>, scan_cost long")
        )

    assert [
        choose_boundary(2, 8, 64),
        choose_boundary(100, 1000, 64),
        choose_boundary(2, 8, 10**6),
    ] == [1, 8, 64]


def test_sample_corpus_matches_reference_sql(spark, sample_store):
    expected = compare.connect(sample_store).execute(JACCARD_GROUPS_SQL).fetchall()
    compare.assert_same_rows(
        queries.jaccard_groups(spark, sample_store).collect(), expected
    )
