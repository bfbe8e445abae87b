"""Weighted MinHash document fingerprints using improved consistent weighted sampling (Ioffe, 2010).

Two fingerprints match in each sample with a probability equal to the generalised Jaccard similarity of
the texts: the sum of per-term minimum weights divided by the sum of per-term maximum weights.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.llm.arrays import mix64, offsets_to_row_indices, run_offsets
from fareloom.llm.batches import limit_arrow_batch_size
from fareloom.llm.corpus import sanitize_text
from fareloom.llm.words import Words

# Each sample is stored as 16 bits, so unrelated samples collide with probability 1/65,536.
_DIGITS_PER_SAMPLE = 4

_UNIFORM_BITS = 21


def _hashes_to_uniforms(hashes: np.ndarray, count: int) -> list[np.ndarray]:
    """Derive up to three independent uniform values in the open interval (0, 1) from each 64-bit hash."""
    fields = (hashes >> np.uint64(_UNIFORM_BITS * field) for field in range(count))
    buckets = (field.astype(np.int32) & (1 << _UNIFORM_BITS) - 1 for field in fields)
    return [
        (bucket.astype(np.float32) + np.float32(0.5)) / np.float32(1 << _UNIFORM_BITS)
        for bucket in buckets
    ]


def _draw_weighted_samples(
    terms: np.ndarray, log_weights: np.ndarray, seed: np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's quantized weight level and positive cost. The term with the lowest cost is sampled."""
    hashes = mix64(terms ^ seed)
    u1, u2, phase = _hashes_to_uniforms(hashes, 3)
    u3, u4 = _hashes_to_uniforms(mix64(hashes), 2)
    step, scale = -np.log(u1 * u2), -np.log(u3 * u4)  # Both follow Gamma(2, 1).
    level = np.floor(log_weights / step + phase)
    return level, scale * np.exp(-step * (level - phase + 1))


def _compute_signatures(texts: pa.Array, samples: int, term_words: int) -> np.ndarray:
    """Return one row of samples per text. Values are drawn once per distinct (term, count) pair in the batch."""
    hashes, offsets = Words.of(pc.utf8_lower(texts)).shingles(term_words)
    encoded = pa.array(hashes).dictionary_encode()
    doc_terms, counts = np.unique(
        offsets_to_row_indices(offsets) << 32 | encoded.indices.to_numpy(),
        return_counts=True,
    )
    term_count_pairs, inverse = np.unique(doc_terms << 32 | counts, return_inverse=True)
    terms = encoded.dictionary.to_numpy()[term_count_pairs >> 32]
    log_weights = np.log1p(np.log(term_count_pairs & 0xFFFFFFFF)).astype(np.float32)
    starts = run_offsets(doc_terms >> 32)[:-1]
    nonempty_rows = doc_terms[starts] >> 32
    pair_indices = np.arange(len(term_count_pairs))

    signatures = np.zeros((len(texts), samples), ">u2")
    for sample, seed in enumerate(mix64(np.arange(samples))):
        levels, costs = _draw_weighted_samples(terms, log_weights, seed)
        # Positive floats sort like their bit patterns, so one reduction finds both the minimum cost and its term.
        packed_costs = costs.view(np.int32).astype(np.int64) << 32 | pair_indices
        argmins = np.minimum.reduceat(packed_costs[inverse], starts) & 0xFFFFFFFF
        signatures[nonempty_rows, sample] = mix64(
            terms[argmins] + seed ^ mix64(levels[argmins])
        ) >> np.uint64(48)
    return signatures


def with_fingerprint(
    docs: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    samples: int = 64,
    term_words: int = 1,
) -> DataFrame:
    """Add or replace a column with the fingerprint of a text column, as four hexadecimal digits per sample.

    A term is a lowercase n-gram of ``term_words`` words. Its weight is ``1 + log(count)``, so that stop
    words do not make all long texts look similar. A fingerprint depends only on its own text. Null
    texts and texts without words get all zeros. All rows and other columns are preserved.
    """
    if min(samples, term_words) < 1:
        raise ValueError(
            "a fingerprint needs at least one sample, and a term at least one word"
        )
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row.tobytes().hex()
                for row in _compute_signatures(texts, samples, term_words)
            ],
            pa.string(),
        )

    return docs.withColumn(name, fingerprint(sanitize_text(text)))


def likeness(left: Column, right: Column) -> Column:
    """Estimate the similarity of two texts as the fraction of matching samples in their fingerprints."""
    left_samples, right_samples = (
        F.regexp_extract_all(side, F.lit("." * _DIGITS_PER_SAMPLE), 0)
        for side in (left, right)
    )
    matches = F.array_remove(
        F.zip_with(left_samples, right_samples, lambda x, y: x == y), False
    )
    return F.array_size(matches) * _DIGITS_PER_SAMPLE / F.length(left)
