"""Tests for language identification on held-out documents."""

import zlib

import pytest

from fareloom.llm import queries
from fareloom.llm.language import LanguageModel
from tests.llm.corpora import collect_sorted_by_id, documents, random_text

SCHEMA = "doc_id long, text string, lang string"


def _to_foreign_text(text):
    return text.translate(str.maketrans("aeiou", "уыэяю"))


def test_predicts_language_of_held_out_documents(spark, sample_store, sample_documents):
    rows = collect_sorted_by_id(queries.language_predictions(spark, sample_store))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    correct = [
        row.lang_pred == doc["lang"]
        for row, doc in zip(rows, sample_documents, strict=True)
        if row.held_out
    ]
    assert sum(correct) >= 0.97 * len(correct)


def test_scores_full_text_and_rejects_low_margin_predictions(spark):
    rows = [
        (0, random_text(0, 2000), "la"),
        (1, _to_foreign_text(random_text(1, 2000)), "cy"),
        (2, "unlabelled", None),
        (3, None, "no"),
    ]
    model = LanguageModel.fit(spark.createDataFrame(rows, SCHEMA))
    texts = [
        random_text(2, 30).upper(),
        f"{random_text(3, 2000)} {_to_foreign_text(random_text(4, 20_000))}",
        "xq",
        "12 + 3 😀",
        "",
        None,
    ]
    predictions = collect_sorted_by_id(model.identify(documents(spark, texts)))
    assert [row.lang for row in predictions] == ["la", "cy", "und", "und", "und", "und"]
    assert [(row.closest_lang, row.score) for row in predictions[2:]] == [
        ("cy", 0.5),
        *[("und", 0.0)] * 3,
    ]


def test_fit_raises_when_max_languages_is_exceeded(spark):
    docs = spark.createDataFrame(
        [(doc_id, "text", str(doc_id)) for doc_id in range(4)], SCHEMA
    )
    with pytest.raises(ValueError):
        LanguageModel.fit(docs, max_languages=3)
