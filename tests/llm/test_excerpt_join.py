"""Tests for the excerpt similarity join against a brute-force pairwise comparison."""

import numpy as np
import pyarrow as pa

from fareloom.llm.alignment import Excerpts, find_similar_spans
from fareloom.llm.arrays import to_binary
from fareloom.llm.excerpt_join import join_similar_spans
from fareloom.llm.words import Words
from tests.llm.corpora import apply_random_edits, random_text


def test_hot_key_join_covers_same_shingles_as_brute_force(spark):
    texts = [
        apply_random_edits(random_text("crowd", 70), seed, 2 + seed % 3)
        for seed in range(300)
    ]
    excerpts = Excerpts(
        *Words.of(pa.array(texts)).shingles(5), zeros := np.zeros(len(texts), np.int64)
    )
    later_ids, earlier_ids = np.tril_indices(len(texts), -1)
    spans = find_similar_spans(
        excerpts.take(later_ids), excerpts.take(earlier_ids), 46, 0.8, 12
    )
    expected = {
        (later_ids[pair], pos)
        for pair, first, last in zip(*spans)
        for pos in range(first, last + 1)
    }

    shingles = to_binary(excerpts.shingles, excerpts.bounds).cast(pa.binary())
    columns = {
        "key": zeros,
        "doc_id": np.arange(len(texts)),
        "origin": zeros,
        "place": zeros,
        "shingles": shingles,
    }
    df = spark.createDataFrame(pa.table(columns))
    actual = join_similar_spans(df, df, 46, 0.8, 12).collect()
    assert (
        expected
        and {
            (row.doc_id, pos)
            for row in actual
            for pos in range(row.first, row.last + 1)
        }
        == expected
    )
