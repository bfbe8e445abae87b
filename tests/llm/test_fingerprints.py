"""Tests for fingerprints as an estimator of generalised Jaccard similarity."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fareloom.llm.fingerprints import likeness, with_fingerprint
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    random_text,
)


def _similarity(left, right):
    left_weights, right_weights = (
        Counter(
            {
                word: 1 + math.log(count)
                for word, count in Counter(text.lower().split()).items()
            }
        )
        for text in (left, right)
    )
    return (left_weights & right_weights).total() / (
        left_weights | right_weights
    ).total()


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    text = random_text(0, 300)
    pairs = [
        (text, apply_random_edits(text, 1, num_edits))
        for num_edits in (0, 10, 100, 400)
    ]
    pairs += [
        (text, random_text(1, 300)),
        ("a b c", "A " * 30 + "b b c"),
        ("a", "a " * 1000),
        ("a b", "c d"),
    ]
    pairs_df = spark.createDataFrame(pairs, "text string, other string")
    fingerprints_df = with_fingerprint(
        with_fingerprint(pairs_df, samples=2000), "other", "other_print", samples=2000
    )
    for row in fingerprints_df.withColumn(
        "likeness", likeness(F.col("fingerprint"), F.col("other_print"))
    ).collect():
        assert row.likeness == pytest.approx(
            _similarity(row.text, row.other), abs=0.035
        )


def test_fingerprint_is_independent_of_partitioning(spark):
    texts = EDGE_CASE_TEXTS + [random_text(seed, 50) for seed in range(20)]
    single_partition, multi_partition = (
        [
            row.fingerprint
            for row in collect_sorted_by_id(
                with_fingerprint(documents(spark, texts, num_partitions))
            )
        ]
        for num_partitions in (1, 30)
    )
    assert single_partition == multi_partition and {
        len(fingerprint) for fingerprint in single_partition
    } == {256}
    assert (
        single_partition[:3] == ["0" * 256] * 3
        and len(set(single_partition)) == len(texts) - 2
    )


def test_word_order_affects_bigram_but_not_unigram_fingerprints(spark):
    docs = documents(spark, ["a b c d e f", "f e d c b a"])
    distinct_counts = [
        with_fingerprint(docs, term_words=n).select("fingerprint").distinct().count()
        for n in (1, 2)
    ]
    assert distinct_counts == [1, 2]
