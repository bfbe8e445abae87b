"""End-to-end tests that each pipeline stage's changes are reflected in the packed sequences."""

from itertools import groupby

from pyspark.sql import functions as F

import corpus_pipeline
from fareloom.llm import bpe, queries
from fareloom.llm.fragments import tokenizer_file
from tests.llm.corpora import documents, apply_random_edits, random_text


def test_packed_output_excludes_low_quality_text_duplicates_and_secrets(
    spark, tmp_path
):
    footer = "terms of use\nprivacy\ncontact us"
    # The password is a dummy test value.
    texts = [
        f"{random_text(0, 200)}\n{footer}",
        f"{random_text(1, 900)}\n{footer}",
        f"{random_text(0, 200)}\n{footer}",
        apply_random_edits(random_text(1, 900), 0, 3),
        f"{random_text(4, 100)} password=madeup12345 end",
        "buy now " * 100,
        None,
    ]
    documents(spark, texts).withColumn(
        "n_chars", F.length("text").cast("long")
    ).write.parquet(f"{tmp_path}/documents.parquet")
    chunks = sorted(
        bpe.decode(
            corpus_pipeline.run(spark, str(tmp_path)), tokenizer_file(queries.RANKS)
        ).collect()
    )
    packed_texts = {
        doc_id: b"".join(chunk.decoded for chunk in doc_chunks)[:-1].decode()
        for doc_id, doc_chunks in groupby(chunks, lambda chunk: chunk.doc_id)
    }
    assert packed_texts == {
        0: texts[0],
        1: random_text(1, 900),
        4: f"{random_text(4, 100)} password=[REDACTED] end",
    }


def test_stages_that_modify_text_update_character_count(spark):
    docs = documents(spark, ["a\nb\nc", "a\nb\nc\né token=madeup12345"]).withColumn(
        "n_chars", F.lit(0).cast("long")
    )
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.redact_secrets):
        assert all(
            row.n_chars == len(row.text)
            for row in stage(spark, docs, "unused").collect()
        )
