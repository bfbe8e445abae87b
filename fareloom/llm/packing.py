"""Pack documents into training sequences by concatenating their tokens and splitting at a fixed length."""

import json
from collections.abc import Iterator
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fareloom.llm.arrays import from_binary, to_binary
from fareloom.llm.batches import map_partitions
from fareloom.llm.corpus import select_id_and_text, deduplicate_by_id
from fareloom.llm.fragments import ID_BYTES, ID_TYPE, encode_by_fragments
from fareloom.sources.scratch import materialize

# Bytes of text a task encodes at a time. Larger shards have a lower proportion of distinct fragments.
_SHARD_BYTES = 7 << 20

# Broadcast offsets for up to this many partitions to avoid shuffling token IDs. Above this, use a shuffle join.
_MAX_BROADCAST_PARTS = 4_000_000

# Maximum number of token ID lists held as Python objects at once.
_FRAGMENTS_PER_STEP = 512

# A word in Latin, Greek or Cyrillic letters, which the byte-level pattern never splits.
_SINGLE_WORD_PATTERN = r"^ ?[^\PL\x{0500}-\x{10FFFF}]+$"

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to code points starting at U+0100.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = {byte: 256 + index for index, byte in enumerate(_INVISIBLE_BYTES)}


def _is_plain_byte_level(config: dict) -> bool:
    """Check whether a tokenizer splits raw text with the byte-level pattern and maps each byte to one character."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(token["special"] for token in config["added_tokens"])
    )


class _Encoder:
    """Wrapper around ``tokenizers.Tokenizer`` with truncation, padding and special token parsing disabled."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = True
        self._last_fragments = pa.array([], pa.large_string())
        self._last_ids = pa.array([], pa.list_(pa.uint32()))

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def texts(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.uint32()))

    def fragments(self, fragments: pa.Array) -> pa.ListArray:
        """Encode fragments, reusing cached token IDs for those seen in the previous shard."""
        indices = pc.index_in(fragments, self._last_fragments)
        is_new = indices.is_null()
        ids = pa.concat_arrays(
            [self._last_ids, self._new_fragments(fragments.filter(is_new))]
        )
        indices = pc.replace_with_mask(
            indices,
            is_new,
            pa.array(np.arange(len(self._last_ids), len(ids)), indices.type),
        )
        self._last_fragments, self._last_ids = fragments, ids.take(indices)
        return self._last_ids

    def _new_fragments(self, fragments: pa.Array) -> pa.ListArray:
        """Encode uncached fragments. Single words go directly to the tokenizer's model, which is 3x faster."""
        data, offsets = from_binary(fragments)
        byte_level_text = (
            data.tobytes().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        )
        tokenize_word = self.tokenizer.model.tokenize
        word_mask = pc.match_substring_regex(fragments, _SINGLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        ids = (
            (
                [token.id for token in tokenize_word(byte_level_text[start:end])]
                if is_word
                else self._ids(data[start:end].tobytes().decode())
            )
            for is_word, (start, end) in zip(
                word_mask.tolist(), pairwise(offsets.tolist())
            )
        )
        steps = range(0, len(fragments) + 1, _FRAGMENTS_PER_STEP)
        return pa.concat_arrays(
            [
                pa.array(islice(ids, _FRAGMENTS_PER_STEP), pa.list_(pa.uint32()))
                for _ in steps
            ]
        )


def _tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Tokenize each document and record its token offset within its partition as ``before``.

    ``part`` identifies the partition by its first ``doc_id``.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    use_fragments = _is_plain_byte_level(json.loads(tokenizer_json))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_partition(shards: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoder = None
        partition_id = None
        total_tokens = 0
        for shard in shards:
            if encoder is None:
                encoder = _Encoder(tokenizer_broadcast.value)
                partition_id = shard["doc_id"][0].as_py()
            packed = encode_by_fragments(
                shard["text"],
                encoder.fragments if use_fragments else encoder.texts,
                use_fragments,
            )
            ids, offsets = from_binary(packed, ID_TYPE)
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            position_columns = [
                np.full(len(shard), partition_id),
                total_tokens + offsets[:-1],
                np.diff(offsets),
            ]
            yield [shard["doc_id"], *position_columns, to_binary(ids, offsets)]
            total_tokens += len(ids)

    schema = "doc_id long, part long, before long, doc_tokens long, ids binary"
    return map_partitions(docs, tokenize_partition, schema, _SHARD_BYTES)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, sequence_length: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per segment.

    Each segment has ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids`` (little-endian
    unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` (token offset in the sequence).
    ``end_id`` is appended to every document, and special token strings in the input are encoded as
    ordinary text. All sequences except the last are full.

    The first pass materializes the token IDs with running totals per partition. The second adds the totals
    of the preceding partitions. Document order is preserved within a partition, so sort or shuffle the
    input beforehand to control it. Once the IDs are materialized, task retries cannot change segment positions.

    A null or empty text produces a segment containing only ``end_id``; a long text spans multiple sequences.
    Rows with a null ID are dropped and the rest are deduplicated by ID. Empty input produces no segments.
    """
    if sequence_length < 1:
        raise ValueError("a sequence needs at least one token")
    tokens_df = materialize(
        _tokenize(deduplicate_by_id(select_id_and_text(docs)), tokenizer_path, end_id)
    )
    totals_df = tokens_df.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    partition_offset = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    offsets_df = materialize(totals_df.select("part", partition_offset.alias("base")))
    if offsets_df.count() <= _MAX_BROADCAST_PARTS:
        offsets_df = F.broadcast(offsets_df)

    doc_start = F.col("base") + F.col("before")
    doc_spans_df = tokens_df.join(offsets_df, "part").withColumns(
        {"first": doc_start, "end": doc_start + F.col("doc_tokens")}
    )
    sequence_ids = F.expr(
        f"sequence(first div {sequence_length}, (end - 1) div {sequence_length})"
    )
    sequence_start = F.col("sequence_id") * sequence_length
    segment_start = F.greatest("first", sequence_start)
    start = segment_start - F.col("first")
    length = F.least("end", sequence_start + sequence_length) - segment_start
    return doc_spans_df.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        F.col("ids")
        .substr((start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int"))
        .alias("ids"),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate segments into one row per sequence, with ``ids``, ``n_tokens`` and segment ``boundaries``.

    A short sequence is padded to ``sequence_length`` unless its length is a power of two.
    ``n_tokens`` excludes padding.
    """
    sorted_segments = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences_df = segments.groupBy("sequence_id").agg(
        sorted_segments.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_ids = F.rpad(
        ids, sequence_length * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences_df.select(
        "sequence_id",
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
        "n_tokens",
        F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )
