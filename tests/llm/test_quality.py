"""Tests for quality signals against a pure-Python reference, and for the vote model on votes of known accuracy."""

import random
import re
from collections import Counter

import pytest

from fareloom.llm import queries
from fareloom.llm.quality import (
    QualityRule,
    VoteModel,
    assess_quality,
    drop_low_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_text,
    random_words,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def _expected_counts(text):
    tokenize = re.compile(r"[^\x20\x09-\x0D]+").findall
    words = tokenize(text or "")
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            pos + offset
            for pos, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * num_repeated > 50 * len(words)
    return [
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    ]


def test_counts_match_python_reference(spark):
    fragments = [
        "a",
        "A",
        "é",
        "😀#",
        "<>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\u00a0",
        "\x0c",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(random.Random(seed).choices(fragments, k=seed % 300))
        for seed in range(900)
    ]
    rows = collect_sorted_by_id(assess_quality(documents(spark, texts)))
    assert [[row[name] for name in COUNT_COLUMNS] for row in rows] == list(
        map(_expected_counts, texts)
    )


def test_predictions_match_sample_corpus_labels(
    spark, sample_store, sample_texts, sample_labels
):
    rows = collect_sorted_by_id(queries.quality_verdicts(spark, sample_store))
    assert [[row[name] for name in COUNT_COLUMNS] for row in rows] == list(
        map(_expected_counts, sample_texts)
    )
    assert not any(row.kept for row in rows if row.base_failed)
    correct = [
        row.kept == sample_labels[row.doc_id]["quality"]
        for row in rows
        if row.doc_id in sample_labels and not row.base_failed
    ]
    assert sum(correct) >= 0.95 * len(correct)


def test_vote_model_estimates_accuracies_without_labels_and_downweights_unreliable_rule(
    spark,
):
    rng = random.Random(0)
    accuracies = {"a": 0.97, "b": 0.9, "c": 0.85, "d": 0.6}
    true_labels = [rng.random() < 0.75 for _ in range(6000)]
    rows = [
        (
            100,
            0,
            *(
                int((rng.random() < accuracy) == label)
                for accuracy in accuracies.values()
            ),
        )
        for label in true_labels
    ]
    signals = spark.createDataFrame(rows, ["n_words", "n_repeat_words", *accuracies])
    model = VoteModel.fit(
        signals, [QualityRule(name, name, good=1, bad=0) for name in accuracies]
    )
    assert model.accuracies == pytest.approx(
        accuracies, abs=0.02
    ) and model.good_share == pytest.approx(0.75, abs=0.02)
    kept_by_failed_rules = {
        tuple(row.objections): row.kept
        for row in model.judge(signals.distinct(), 0.5).collect()
    }
    assert (
        kept_by_failed_rules["d",]
        and kept_by_failed_rules["c", "d"]
        and not kept_by_failed_rules["a", "b"]
    )


def test_drops_low_quality_documents_and_preserves_clean_corpus(spark):
    clean = [random_text(seed, 60 + 5 * seed) for seed in range(60)]
    low_quality = [
        " ".join(f"{word.upper()}###" for word in random_words("x", 80)),
        " | ".join(word * 3 for word in random_words("y", 80)),
    ]
    for texts in (clean, clean + low_quality + EDGE_CASE_TEXTS):
        assert [
            row.text
            for row in collect_sorted_by_id(drop_low_quality(documents(spark, texts)))
        ] == clean
