"""Tests for passage deduplication against a brute-force search."""

import re
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareloom.llm import passages as passage_search
from fareloom.llm import queries
from fareloom.llm.arrays import lengths_to_offsets, mix64
from fareloom.llm.passages import (
    PassageDedupConfig,
    compact_windows,
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_text,
    random_words,
)
from tests.support.plans import record_shuffles


@given(
    st.lists(st.lists(st.integers(0, 9), max_size=30), max_size=4), st.integers(1, 8)
)
@settings(deadline=None, database=None)
def test_each_span_of_at_least_width_is_in_exactly_one_window_with_its_min_hash(
    texts, width
):
    hashes = mix64(np.array(sum(texts, []), np.int64))
    offsets = lengths_to_offsets(list(map(len, texts)))
    windows = compact_windows(hashes, offsets, width).T.tolist()
    for doc_start, doc_end in zip(offsets, offsets[1:]):
        for start in range(doc_start, doc_end):
            for end in range(start + width, doc_end + 1):
                window_hashes = [
                    hashes[centre]
                    for left, centre, right in windows
                    if left <= start <= centre < end <= right
                ]
                assert window_hashes == [hashes[start:end].min()]


def _exact_repeat_spans(texts):
    """Return, for each text, the character spans of 50-word windows that also occur in an earlier text."""
    first_seen, spans = {}, []
    for doc_id, text in enumerate(texts):
        matches = list(re.finditer(r"[^\x20\x09-\x0D]+", text or ""))
        words = [match[0] for match in matches]
        repeated_starts = (
            pos
            for pos in range(len(matches) - 49)
            if first_seen.setdefault(hash(tuple(words[pos : pos + 50])), doc_id)
            < doc_id
        )
        spans.append(
            [(matches[pos].start(), matches[pos + 49].end()) for pos in repeated_starts]
        )
    return spans


def _shingles(text):
    words = text.split()
    return set(zip(*(words[offset:] for offset in range(5))))


def test_removes_all_exact_duplicates_and_only_previously_seen_text_from_sample(
    spark, sample_store, sample_texts
):
    rows = collect_sorted_by_id(queries.passage_dedup(spark, sample_store))
    seen = set()
    exact_spans = _exact_repeat_spans(sample_texts)
    assert sum(map(bool, exact_spans)) > 50
    for row, text, repeats in zip(rows, sample_texts, exact_spans, strict=True):
        spans = [
            tuple(map(int, span.split(":")))[1:]
            for span in row.removed_spans.split(",")
            if span
        ]
        assert all(
            any(start <= low and high <= end for start, end in spans)
            for low, high in repeats
        )
        for start, end in spans:
            removed = _shingles(text[start:end])
            assert len(text[start:end].split()) >= 50 and len(
                removed & seen
            ) >= 0.8 * len(removed)
        assert len(row.text) + row.n_removed_chars == len(
            text
        ) and row.n_removed_passages == len(spans)
        seen |= _shingles(text)


def test_removes_passage_only_from_later_documents_and_keeps_short_duplicates(spark):
    passage = random_text("passage", 50)
    short = random_text("short", 49)
    texts = [
        f"{random_text(0, 70)} {passage} {short}",
        f"😀 é\n{passage}\nend",
        f"x {short} y",
        f"{random_text(3, 60)} " * 2,
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted_by_id(remove_repeated_passages(documents(spark, texts)))
    assert [row.text for row in rows] == [texts[0], "😀 é\n\nend", *texts[2:]]
    assert [tuple(span) for row in rows for span in row.removed_passages] == [
        (4, 4 + len(passage), 0)
    ]


def test_finds_near_duplicates_without_exact_fifty_word_match(spark):
    texts = []
    for seed in range(60):
        passage = random_words(f"passage {seed}", 80)
        edited = (
            passage[:40]
            + [["other"], [], ["one", passage[40]]][seed % 3]
            + passage[41:]
        )
        texts += [
            " ".join(random_words(f"a{seed}", 90) + passage),
            " ".join(
                random_words(f"b{seed}", 30) + edited + random_words(f"c{seed}", 30)
            ),
        ]
    actual = find_repeated_passages(documents(spark, texts)).collect()
    assert all(row.doc_id == row.source_id + 1 for row in actual)
    assert len(actual) >= 59


def test_finds_duplicate_when_earlier_fragments_cover_all_its_shingles(spark):
    texts, expected = [], []
    for seed in range(10):
        passage = random_words(seed, 52)
        texts += [
            " ".join(
                random_words(f"a{seed}", 60)
                + passage[:40]
                + random_words(f"b{seed}", 60)
            )
        ]
        texts += [
            " ".join(
                random_words(f"c{seed}", 60)
                + passage[12:]
                + random_words(f"d{seed}", 60)
            )
        ]
        texts += [" ".join(["first", *passage]), " ".join(passage)]
        expected.append((len(texts) - 1, 0, len(texts[-1]), len(texts) - 2))
    assert (
        sorted(map(tuple, find_repeated_passages(documents(spark, texts)).collect()))
        == expected
    )


def test_removes_every_near_duplicate_in_long_document_regardless_of_preceding_text(
    spark,
):
    texts, expected = [], []
    for seed in range(12):
        passage = random_words(f"passage {seed}", 80)
        first, second = (
            " ".join([*passage[:40], word, *passage[41:]]) for word in ("one", "two")
        )
        prefix = random_text(f"above {seed}", 400)
        gap = random_text(f"gap {seed}", [300, 20, 1][seed % 3])
        quote = " ".join(passage[28:38])
        texts += [
            " ".join(passage),
            f"{prefix} {quote if seed % 2 else first} {gap} {second} end",
        ]
        expected += [texts[-2], f"{prefix} {quote if seed % 2 else ''} {gap}  end"]
    assert [
        row.text
        for row in collect_sorted_by_id(
            remove_repeated_passages(documents(spark, texts))
        )
    ] == expected


def test_finds_near_duplicate_when_earlier_documents_contain_fragments_of_its_source(
    spark,
):
    passages = [random_words(f"passage {seed}", 80) for seed in range(20)]
    texts = [
        " ".join(
            random_words(f"a{seed} {pos}", 50)
            + passage[pos : pos + 20]
            + random_words(f"b{seed} {pos}", 50)
        )
        for seed, passage in enumerate(passages)
        for pos in range(0, 64, 4)
    ]
    expected = []
    for seed, passage in enumerate(passages):
        edited = (
            passage[:40]
            + [["other"], [], ["one", passage[40]]][seed % 3]
            + passage[41:]
        )
        texts += [" ".join(passage), " ".join(edited)]
        expected.append((len(texts) - 1, len(texts) - 2))
    actual = collect_sorted_by_id(find_repeated_passages(documents(spark, texts)))
    assert [(row.doc_id, row.source_id) for row in actual] == expected
    assert all((row.start, row.end) == (0, len(texts[row.doc_id])) for row in actual)


def test_merges_adjacent_passages_when_duplicate_spans_their_boundary(spark):
    halves = random_text("left", 60), random_text("right", 60)
    actual = find_repeated_passages(
        documents(spark, [*halves, " ".join(halves), " ".join(halves)])
    ).collect()
    assert sorted(row.doc_id for row in actual) == [2, 2, 3]


def test_frequent_passage_is_kept_only_in_first_document(spark):
    passage = random_text("shared", 60)
    actual = collect_sorted_by_id(
        find_repeated_passages(
            documents(spark, [f"start{n} {passage} end{n}" for n in range(400)])
        )
    )
    assert [(row.doc_id, row.end - row.start, row.source_id) for row in actual] == [
        (n, len(passage), 0) for n in range(1, 400)
    ]


def test_sliced_comparison_finds_all_near_duplicates_and_leaves_no_text_or_excerpt_checkpoints(
    spark, monkeypatch
):
    texts, expected = [], []
    for seed in range(6):
        passage = random_words(f"passage {seed}", 80)
        for pos in range(0, 64, 4):
            texts += [
                " ".join(
                    random_words(f"a{seed} {pos}", 50)
                    + passage[pos : pos + 20]
                    + random_words(f"b{seed} {pos}", 50)
                )
            ]
        texts += [" ".join(passage), " ".join([*passage[:40], "other", *passage[41:]])]
        expected.append((len(texts) - 1, 0, len(texts[-1]), len(texts) - 2))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    monkeypatch.setattr(passage_search, "_slice_count", lambda *sizes: 3)
    assert (
        sorted(map(tuple, find_repeated_passages(documents(spark, texts)).collect()))
        == expected
    )
    stored_columns = {
        name
        for path in set(checkpoint_dir.rglob("*.parquet")) - existing_files
        for name in pq.read_schema(path).names
    }
    assert stored_columns and not stored_columns & {
        "text",
        "shingles",
        "windows",
        "links",
    }


def test_shuffles_excerpts_once_and_packs_repeated_shingles_before_shuffle(
    spark, monkeypatch, capsys
):
    passage = random_words("passage 0", 80)
    texts = [
        " ".join(
            random_words(f"a{pos}", 50)
            + passage[pos : pos + 20]
            + random_words(f"b{pos}", 50)
        )
        for pos in range(0, 64, 4)
    ]
    texts += [" ".join(passage)] * 3 + [
        " ".join([*passage[:40], "other", *passage[41:]])
    ]
    shuffles = record_shuffles(monkeypatch, capsys)
    actual = collect_sorted_by_id(find_repeated_passages(documents(spark, texts)))
    assert list(map(tuple, actual)) == [
        (doc_id, 0, len(texts[doc_id]), 16) for doc_id in (17, 18, 19)
    ]
    assert sum({"origin", "shingles"} <= set(columns) for columns in shuffles) == 1
    assert ["doc_id", "mark"] not in shuffles


def test_invalid_config_raises():
    with pytest.raises(ValueError):
        PassageDedupConfig(hashes=2, min_agreeing=3)
