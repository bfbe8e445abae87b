"""Tests for repeated key detection against a brute-force count."""

from collections import Counter

import numpy as np
import pytest

from fareloom.llm.arrays import from_list_array, offsets_to_row_indices
from fareloom.llm.occurrences import (
    find_repeated_positions,
    find_repeated_spans,
    find_merged_repeated_spans,
)
from fareloom.sources.scratch import materialize
from tests.support.plans import record_shuffles


def test_finds_repeated_positions_for_rare_and_hot_keys(spark):
    def extract_positions(batch):
        keys, offsets = from_list_array(batch["keys"])
        return (
            keys.to_numpy(),
            offsets_to_row_indices(offsets),
            np.arange(len(keys)) - offsets[offsets_to_row_indices(offsets)],
        )

    rng = np.random.default_rng(0)
    docs = {doc_id: rng.zipf(1.2, 40).tolist() for doc_id in range(-30, 90)} | {
        90: [],
        91: [-1],
    }
    counts = Counter(key for keys in docs.values() for key in keys)
    first_seen = {}
    expected = {}
    for doc_id, keys in docs.items():
        for pos, key in enumerate(keys):
            if counts[key] > 1:
                expected.setdefault(doc_id, []).append(
                    2 * pos + (first_seen.setdefault(key, doc_id) < doc_id)
                )
    df = spark.createDataFrame(
        list(docs.items()), "doc_id long, keys array<long>"
    ).repartition(3)
    actual = find_repeated_positions(df, extract_positions, 5).collect()
    assert sorted(
        (row.doc_id, np.frombuffer(row.repeats, np.int32).tolist()) for row in actual
    ) == list(expected.items())


@pytest.fixture
def crowd(spark):
    """Return heavily duplicated key lists with permuted IDs as a dict and a DataFrame, plus a span extractor."""

    def extract_spans(batch):
        keys, offsets = from_list_array(batch["keys"])
        starts = np.arange(len(keys)) - offsets[offsets_to_row_indices(offsets)]
        return (
            keys.to_numpy(),
            offsets_to_row_indices(offsets),
            starts,
            starts + 2,
            np.ones_like(starts),
        )

    rng = np.random.default_rng(1)
    key_lists = [rng.zipf(1.1, 40).tolist() for _ in range(60)] + [
        list(range(-60, -10))
    ] * 200
    key_lists += [[-1] * 300, [-1], [-1] * 300, [-2] * 300, [-3], []]
    docs = dict(zip((rng.permutation(len(key_lists)) - 30).tolist(), key_lists))
    df = spark.createDataFrame(
        list(docs.items()), "doc_id long, keys array<long>"
    ).repartition(3)
    return dict(sorted(docs.items())), materialize(df), extract_spans


def _repeats_with_first_occurrence(docs):
    """Return ``(key, doc_id, position, first_doc_id, first_position)`` for every occurrence of a repeated key."""
    counts = Counter(key for keys in docs.values() for key in keys)
    first_seen = {}
    occurrences = (
        (key, doc_id, pos)
        for doc_id, keys in docs.items()
        for pos, key in enumerate(keys)
    )
    return [
        (key, *location, *first_seen.setdefault(key, location))
        for key, *location in occurrences
        if counts[key] > 1
    ]


@pytest.mark.parametrize("buckets", [1, 5, 300])
def test_finds_first_occurrence_of_hot_keys_using_only_bucketed_shuffles(
    crowd, buckets, monkeypatch, capsys
):
    docs, df, extract_spans = crowd
    expected_spans, expected_positions = [], {}
    for key, doc_id, pos, source_id, source_pos in _repeats_with_first_occurrence(docs):
        expected_spans.append((key, doc_id, pos, pos + 2, 1, source_id, source_pos + 1))
        expected_positions.setdefault(doc_id, []).append(2 * pos + (source_id < doc_id))
    shuffles = record_shuffles(monkeypatch, capsys)
    assert sorted(
        map(
            tuple,
            materialize(find_repeated_spans(df, extract_spans, buckets)).collect(),
        )
    ) == sorted(expected_spans)
    actual = materialize(
        find_repeated_positions(df, lambda batch: extract_spans(batch)[:3], buckets)
    ).collect()
    assert sorted(
        (row.doc_id, np.frombuffer(row.repeats, np.int32).tolist()) for row in actual
    ) == list(expected_positions.items())
    assert {columns[0] for columns in shuffles} == {"bucket"}


@pytest.mark.parametrize("buckets", [1, 5, 300])
def test_merges_overlapping_spans_repeated_from_earlier_documents(crowd, buckets):
    docs, df, extract_spans = crowd
    expected = []
    for _, doc_id, pos, source_id, _ in _repeats_with_first_occurrence(docs):
        if source_id == doc_id:
            continue
        if expected and expected[-1][0] == doc_id and pos <= expected[-1][2]:
            expected[-1][2:] = pos + 2, min(source_id, expected[-1][3])
        else:
            expected.append([doc_id, pos, pos + 2, source_id])
    assert (
        sorted(
            map(list, find_merged_repeated_spans(df, extract_spans, buckets).collect())
        )
        == expected
    )
