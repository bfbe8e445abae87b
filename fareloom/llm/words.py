"""Vectorized word tokenization of text batches, without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from fareloom.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    from_binary,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
    to_binary,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Lookup tables that flag which byte values are part of a word. Non-ASCII bytes always are.
NOT_WHITE_SPACE = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))
NOT_PUNCTUATION = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


def byte_mask(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map bytes to a boolean mask using a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), bool)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``.

    ``codes`` index into ``vocabulary``, so word-level values are computed once per distinct word.
    ``starts`` and ``ends`` are byte offsets into the UTF-8 buffer ``data``, which ``text_bounds`` splits into texts.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_WHITE_SPACE) -> "Words":
        """Tokenize texts into maximal runs of word bytes. A null text has no words."""
        data, text_bounds = from_binary(texts)
        is_word_byte = byte_mask(data, word_bytes)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[text_bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        encoded = (
            to_binary(data[is_word_byte], lengths_to_offsets(ends - starts))
            .view(pa.large_string())
            .dictionary_encode()
        )
        bounds = np.searchsorted(starts, text_bounds)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            bounds,
            starts,
            ends,
            data,
            text_bounds,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of every shingle of ``width`` words, in order, and the per-text offsets.

        A shorter text has one shingle of all its words, and a text without words has none.
        """
        vocab_bytes = self.vocabulary.view(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        padded_bounds = lengths_to_offsets(self.counts + width)
        padded = np.zeros(padded_bounds[-1] + width, np.uint64)
        padded[concat_ranges(padded_bounds[:-1], self.counts)] = word_hashes[self.codes]
        rolling_hashes = np.zeros(padded_bounds[-1], np.uint64)
        for offset in range(width):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += padded[offset : offset + len(rolling_hashes)]
        shingle_counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        return mix64(
            rolling_hashes[concat_ranges(padded_bounds[:-1], shingle_counts)]
        ), lengths_to_offsets(shingle_counts)

    def character_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Convert inclusive word ranges to text indices, and start and exclusive end offsets in that text's code points."""
        text_indices = offsets_to_row_indices(self.bounds)[first]
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts, starts, ends = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in (
                self.text_bounds[text_indices],
                self.starts[first],
                self.ends[last],
            )
        )
        return text_indices, starts - text_starts, ends - text_starts
