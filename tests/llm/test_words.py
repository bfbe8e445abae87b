"""Tests for word splitting, shingling and batching, using Python string handling as the reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fareloom.llm.batches import BATCH_BYTES, map_batches
from fareloom.llm.corpus import training_sample
from fareloom.llm.words import Words
from tests.llm.corpora import documents, random_text

TEXTS = st.lists(st.none() | st.text("ab é😀\n\t\x1c\u00a0", max_size=20), max_size=6)


def _find_words(text):
    return list(re.finditer(r"[^\x20\x09-\x0D]+", text or ""))


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_and_offsets_match_python_regex(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [
        (row, match) for row, text in enumerate(texts) for match in _find_words(text)
    ]
    assert words.vocabulary.take(words.codes).to_pylist() == [
        match[0] for _, match in expected
    ]
    indices = np.arange(len(expected))
    assert list(zip(*words.character_spans(indices, indices))) == [
        (row, *match.span()) for row, match in expected
    ]


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, width):
    hashes, offsets = Words.of(pa.array(texts, pa.string())).shingles(width)
    tokenized = [tuple(match[0] for match in _find_words(text)) for text in texts]
    shingles_by_doc = [
        (
            [words[i : i + width] for i in range(max(len(words) - width + 1, 1))]
            if words
            else []
        )
        for words in tokenized
    ]
    assert np.diff(offsets).tolist() == list(map(len, shingles_by_doc))
    all_shingles = [
        shingle for doc_shingles in shingles_by_doc for shingle in doc_shingles
    ]
    assert (
        len(set(all_shingles))
        == len(set(hashes))
        == len(set(zip(all_shingles, hashes)))
    )


def test_map_batches_splits_large_partition_into_bounded_batches(spark):
    df = spark.range(2000, numPartitions=1).select(
        F.repeat(F.col("id").cast("string"), 2000).alias("text")
    )
    sizes = [
        row.size
        for row in map_batches(
            df, lambda batch: [[batch.nbytes]], "size long"
        ).collect()
    ]
    assert len(sizes) > 4 and max(sizes) < 1.1 * BATCH_BYTES


def test_training_sample_is_bounded_per_label_and_independent_of_partitioning(spark):
    texts = [random_text(seed, 30) for seed in range(300)]
    labels_df = spark.range(300).select(
        F.col("id").alias("doc_id"), (F.col("id") < 10).alias("label")
    )
    samples = [
        training_sample(documents(spark, texts, partitions), labels_df, 100, 5000)
        for partitions in (1, 7)
    ]
    assert samples[0].equals(samples[1])
    rows = samples[0].to_pylist()
    assert sum(row["label"] for row in rows) == 10
    assert 4500 < sum(len(row["text"]) for row in rows if not row["label"]) <= 5000
    assert len(training_sample(documents(spark, texts), labels_df, 4, 5000)) == 8
