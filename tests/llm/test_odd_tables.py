"""Tests for every operator and stage with empty input, nulls, duplicate rows and conflicting column names."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fareloom.llm import (
    bpe,
    jaccard,
    lines,
    packing,
    passages,
    quality,
    queries,
    secrets,
)
from fareloom.llm.fingerprints import with_fingerprint
from fareloom.llm.fragments import tokenizer_file
from fareloom.llm.language import LanguageModel
from fareloom.llm.toxicity import ToxicityModel
from fareloom.sources.scratch import materialize
from tests.llm.corpora import random_text, table

ROWS = [
    (1, random_text(1, 80)),
    (1, random_text(1, 80)),
    (2, "a"),
    (2, random_text(2, 80)),
    (None, random_text(3, 80)),
    (-4, None),
    (2**62, random_text(5, 80)),
]
CONFLICTING_COLUMNS = "doc rest start end size key salt count lines spans removed signals n_words kept ids part a.b _row".split()

ALL_ROW_IDS = [doc_id for doc_id, _ in ROWS]
DISTINCT_IDS = [1, 2, -4, 2**62]
VALID_ROW_IDS = [1, 1, 2, None, 2**62]


def _stage_as_operator(stage):
    return lambda docs: stage(docs.sparkSession, docs, "unused")


# Name -> (operator, expected output IDs, whether unused input columns are passed through).
OPERATORS = {
    "passages": (passages.remove_repeated_passages, DISTINCT_IDS, True),
    "lines": (lines.remove_repeated_lines, DISTINCT_IDS, True),
    "packing": (
        lambda docs: packing.pack_documents(
            docs, tokenizer_file(queries.TOKENIZER), 4096
        ),
        DISTINCT_IDS,
        False,
    ),
    "jaccard": (jaccard.near_duplicate_groups, DISTINCT_IDS, False),
    "toxicity": (
        lambda docs: ToxicityModel.fit(
            docs, docs.withColumn("toxic", F.col("doc_id") % 2)
        ).score(docs),
        ALL_ROW_IDS,
        False,
    ),
    "bpe": (
        lambda docs: bpe.encode(docs, tokenizer_file(queries.RANKS)),
        ALL_ROW_IDS,
        False,
    ),
    "secrets": (secrets.find_secrets, DISTINCT_IDS, False),
    "fingerprints": (with_fingerprint, ALL_ROW_IDS, True),
    "quality": (quality.assess_quality, ALL_ROW_IDS, False),
    "language": (
        lambda docs: LanguageModel.fit(docs).identify(docs),
        ALL_ROW_IDS,
        False,
    ),
    "quality stage": (
        _stage_as_operator(corpus_pipeline.keep_good_documents),
        VALID_ROW_IDS,
        True,
    ),
    "line stage": (
        _stage_as_operator(corpus_pipeline.drop_repeated_lines),
        DISTINCT_IDS,
        True,
    ),
    "duplicate stage": (
        _stage_as_operator(corpus_pipeline.drop_near_duplicates),
        DISTINCT_IDS,
        True,
    ),
    "secret stage": (
        _stage_as_operator(corpus_pipeline.redact_secrets),
        DISTINCT_IDS,
        True,
    ),
    "packing stage": (
        _stage_as_operator(corpus_pipeline.pack_sequences),
        DISTINCT_IDS,
        False,
    ),
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    # Deliberately corrupt the last text by appending an invalid UTF-8 byte.
    text = F.when(
        F.col("doc_id") == 2**62, F.concat("text", F.lit(b"\xff").cast("string"))
    ).otherwise(F.col("text"))
    lang = F.when(F.col("doc_id") == 1, "en")
    return materialize(
        table(spark, ROWS).select(
            "doc_id",
            text.alias("text"),
            lang.alias("lang"),
            *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
        )
    )


@pytest.fixture(scope="module")
def results(odd_docs):
    """Run all operators concurrently, since each leaves most cores idle on such a small input."""
    inputs = {"odd": odd_docs, "empty": materialize(odd_docs.filter("doc_id = 0"))}

    def run_operator(name, docs):
        result = OPERATORS[name][0](docs)
        return result.dtypes, result.drop("text").collect()

    with ThreadPoolExecutor(6) as pool:
        return {
            (name, kind): pool.submit(run_operator, name, docs)
            for name in OPERATORS
            for kind, docs in inputs.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_edge_case_input_returns_expected_ids_and_passthrough_columns(name, results):
    _, expected_ids, preserves_columns = OPERATORS[name]
    _, rows = results[name, "odd"].result()
    assert sorted((row.doc_id for row in rows), key=str) == sorted(
        expected_ids, key=str
    )
    assert not preserves_columns or all(
        row[column] == column for row in rows for column in CONFLICTING_COLUMNS
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows_with_same_output_schema(name, results):
    assert results[name, "empty"].result() == (results[name, "odd"].result()[0], [])


@pytest.mark.parametrize(
    "name", ["quality stage", "line stage", "duplicate stage", "secret stage"]
)
def test_stage_preserves_input_schema(name, results, odd_docs):
    assert results[name, "odd"].result()[0] == odd_docs.dtypes
