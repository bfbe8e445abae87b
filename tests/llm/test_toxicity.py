"""Tests for the CRF against brute-force enumeration and for the toxicity model on held-out documents."""

import zlib
from itertools import product

import numpy as np
import pytest

from fareloom.llm import crf, queries
from fareloom.llm.toxicity import ToxicityModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_text,
    random_words,
)


@pytest.mark.parametrize("seed", range(5))
def test_crf_marginals_match_brute_force_enumeration(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(0, 3, 12)
    transitions = rng.normal(0, 2, (2, 2))
    scores[[0, 5, -1]] = -np.inf
    tag_seqs = np.array(list(product((0, 1), repeat=len(scores))))
    weights = np.exp(
        np.where(tag_seqs, scores, 0).sum(axis=1)
        + transitions[tag_seqs[:, :-1], tag_seqs[:, 1:]].sum(axis=1)
    )
    marginals, pair_marginals = crf.forward_backward(scores, transitions)
    assert marginals == pytest.approx(weights @ tag_seqs / weights.sum(), abs=1e-9)
    assert pair_marginals == pytest.approx(
        weights @ (tag_seqs[:, :-1] * tag_seqs[:, 1:]) / weights.sum(), abs=1e-9
    )


def test_crf_tags_context_dependent_token_using_previous_token():
    tokens = np.array([-1, *[0, 0, 1, 2, 0, 0, 2, 0, 2, 0, -1] * 50])
    tags = (tokens == 1) | (np.roll(tokens, 1) == 1)
    features = np.arange(3).reshape(3, 1)
    weights, transitions = crf.fit(features, tokens, tags, 3)
    marginals, _ = crf.forward_backward(
        crf.token_scores(features, tokens, weights), transitions
    )
    assert ((marginals > 0.5) == tags).all()


def _make_toxic_text(seed):
    # The toxic words are synthetic: one stem with many suffixes.
    return " ".join(
        f"grox{word}" if index % 25 == 7 else word
        for index, word in enumerate(random_words(seed, 100))
    )


def test_toxic_stem_with_unseen_suffixes_is_tagged_at_correct_offsets(spark):
    texts = [
        _make_toxic_text(seed) if seed % 5 == 0 else random_text(seed, 100)
        for seed in range(200)
    ]
    labels_df = spark.createDataFrame(
        [(seed, int(seed % 5 == 0)) for seed in range(200)] + [(1, None)],
        "doc_id long, toxic int",
    )
    model = ToxicityModel.fit(documents(spark, texts), labels_df)
    unseen = "😀 ñi ba, “Groxzzz” de fi groxqq groxyy! go"
    toxic, *clean = collect_sorted_by_id(
        model.score(
            documents(spark, [unseen, random_text("long", 50_000), *EDGE_CASE_TEXTS])
        )
    )
    assert [unseen[span.start : span.end] for span in toxic.spans] == [
        "“Groxzzz”",
        "groxqq groxyy",
    ]
    assert toxic.score > 0.7 and all(
        0 <= row.score < 0.3 and not row.spans for row in clean
    )


def test_lexicon_enables_tagging_of_rare_words(spark):
    docs_df = documents(
        spark,
        [
            f"{random_text(0, 40)} zork",
            f"zork {random_text(1, 40)}",
            random_text(2, 40),
        ],
    )
    labels_df = spark.createDataFrame(
        [(0, 1), (1, 1), (2, 0)], "doc_id long, toxic int"
    )
    span_counts = [
        [
            len(row.spans)
            for row in collect_sorted_by_id(
                ToxicityModel.fit(docs_df, labels_df, lexicon).score(docs_df)
            )
        ]
        for lexicon in ([], ["Zork"])
    ]
    assert span_counts == [[0, 0, 0], [1, 1, 0]]


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    model = ToxicityModel.fit(
        docs_df, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert {row.score for row in model.score(docs_df).collect()} == {0.5}


def test_held_out_predictions_meet_recall_and_precision_thresholds(
    spark, sample_store, sample_labels
):
    rows = collect_sorted_by_id(queries.toxicity_scores(spark, sample_store))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    outcomes = [
        (sample_labels[row.doc_id]["toxic"], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in sample_labels
    ]
    tp = outcomes.count((1, 1))
    assert tp >= 0.75 * (tp + outcomes.count((1, 0))) and tp >= 0.9 * (
        tp + outcomes.count((0, 1))
    )
