"""Compression-based language identification: text compresses best with a dictionary of the same language."""

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.llm.batches import map_batches
from fareloom.llm.corpus import select_id_and_text, training_sample

UNDETERMINED = "und"

# Compress long texts in chunks: beyond a few kilobytes, matches come from the text itself, not the dictionary.
_CHUNK_BYTES = 2048
_COMPRESSION_LEVEL = 5

# Softmax temperature: saving this many bytes makes one language e times as likely as another.
_BYTES_PER_NAT = 3.0

_ONLY_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_LETTER = regex.compile(r"\p{L}")


def _normalize_words(text: str) -> list[bytes]:
    """Split text into lowercase words, dropping ASCII digits and punctuation, which all languages share."""
    return text.lower().encode().translate(_ONLY_LETTERS).split()


def _build_dictionary(texts: list[str], max_bytes: int) -> bytes:
    """Build a dictionary of the top words by document frequency, most frequent last, where matches cost least."""
    doc_freq = Counter(
        word
        for text in dict.fromkeys(texts)
        for word in dict.fromkeys(_normalize_words(text))
    )
    return b" ".join(
        [b"", *(word for word, _ in reversed(doc_freq.most_common())), b""]
    )[-max_bytes:]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL, dict_data=dictionary)


def _compressed_sizes(
    text: str, compressors: list[zstandard.ZstdCompressor]
) -> list[int]:
    normalized = b" ".join([b"", *_normalize_words(text), b""])
    chunks = [
        normalized[start : start + _CHUNK_BYTES]
        for start in range(0, len(normalized), _CHUNK_BYTES)
    ]
    return [
        sum(len(compressor.compress(chunk)) for chunk in chunks)
        for compressor in compressors
    ]


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one raw-content Zstandard dictionary per language."""

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        dictionary_bytes: int = 64 << 10,
        max_rows: int = 1000,
        max_chars: int = 1_000_000,
        max_languages: int = 256,
    ) -> "LanguageModel":
        """Train on the ``text`` of rows with a non-null ``lang``.

        Samples at most ``max_rows`` texts and ``max_chars`` total characters per language. Every task receives
        all dictionaries, so more than ``max_languages`` distinct values of ``lang`` raise ``ValueError``.
        """
        labels = docs.select("doc_id", F.col("lang").alias("label"))
        if labels.agg(F.count_distinct("label")).first()[0] > max_languages:
            raise ValueError(f"lang has more than {max_languages} values")
        sample = training_sample(docs, labels, max_rows, max_chars)
        by_language = (
            sample.group_by("label", use_threads=False)
            .aggregate([("text", "list")])
            .sort_by("label")
        )
        pairs = zip(by_language["label"], by_language["text_list"])
        return cls(
            {
                language.as_py(): _build_dictionary(texts.as_py(), dictionary_bytes)
                for language, texts in pairs
            }
        )

    def identify(self, docs: DataFrame, min_margin: float = 0.01) -> DataFrame:
        """Predict each row's language, returning ``doc_id``, ``closest_lang``, ``margin``, ``score`` and ``lang``.

        ``closest_lang`` is the language that compresses the full text to the fewest bytes, with ties broken
        alphabetically. ``margin`` is the fraction of bytes saved over the second-best language, and ``score``
        is the prediction's probability, from 0 to 1. ``lang`` is ``closest_lang``, or ``und`` if the margin
        is below ``min_margin``.

        If the text is null or has no letters, or the model has no languages, both language columns are ``und``
        and the margin and score are 0. Every row gets a result, even if its ID is null or duplicated.
        """
        languages = list(self.dictionaries)
        contents = list(self.dictionaries.values())

        def classify(
            text: str, compressors: list[zstandard.ZstdCompressor]
        ) -> tuple[str, float, float]:
            if not languages or not _LETTER.search(text):
                return UNDETERMINED, 0.0, 0.0
            sizes = _compressed_sizes(text, compressors)
            best_size, second_best_size, *_ = sorted([*sizes, math.inf])
            score = 1 / sum(
                math.exp((best_size - size) / _BYTES_PER_NAT) for size in sizes
            )
            return (
                languages[sizes.index(best_size)],
                1 - best_size / second_best_size,
                score,
            )

        def classify_batch(batch: pa.RecordBatch) -> list:
            compressors = [_build_compressor(content) for content in contents]
            predictions = [
                classify(text, compressors) for text in batch["text"].to_pylist()
            ]
            return [batch["doc_id"], *map(np.array, zip(*predictions))]

        schema = "doc_id long, closest_lang string, margin double, score double"
        accepted_lang = F.when(
            F.col("margin") >= min_margin, F.col("closest_lang")
        ).otherwise(UNDETERMINED)
        return map_batches(select_id_and_text(docs), classify_batch, schema).withColumn(
            "lang", accepted_lang
        )
