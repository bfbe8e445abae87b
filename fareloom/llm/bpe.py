"""Byte-level byte-pair encoding (BPE) and decoding, with merges vectorized over each shard of the corpus."""

import base64
import heapq
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.llm.arrays import (
    lengths_to_offsets,
    find_in_sorted,
    from_binary,
    from_list_array,
    concat_ranges,
    row_sums,
    run_offsets,
    to_binary,
    to_list_array,
)
from fareloom.llm.batches import limit_arrow_batch_size, map_batches
from fareloom.llm.corpus import select_id_and_text
from fareloom.llm.fragments import ID_TYPE, SPLIT_PATTERN, encode_by_fragments

# Sentinel for word boundaries and for positions whose token was merged into its left neighbour.
_NO_TOKEN = -1

# Bytes of text encoded at a time. Applying the merges takes roughly 30 times this much memory.
_SHARD_BYTES = 5 << 20

_POSITIONS_PER_STEP = 1 << 18
_STRINGS_PER_STEP = 1 << 14


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line holds a Base64-encoded token and its rank, which is also its id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _token_bytes_by_id(ranks: dict[bytes, int]) -> pa.Array:
    """Return token bytes indexed by id, with null for ids missing from ``ranks``."""
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.large_binary())


@dataclass(frozen=True)
class _Merges:
    """Merge table: sorted keys of all id pairs that concatenate to a token, with that token's rank."""

    spellings: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> "_Merges":
        merges = sorted(
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        pairs, merged_ranks = np.array(merges, np.int64).reshape(-1, 2).T.copy()
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(
            _token_bytes_by_id(ranks), byte_ids, pairs, merged_ranks.astype(np.int32)
        )


class _MergeState:
    """The tokens of many words as one linked list, with an inverted index from each merge to its positions.

    An index entry goes stale when a neighbour merges first. ``offers`` holds the rank of the merge currently
    available at each position, so stale entries are skipped lazily instead of being found and removed.
    """

    def __init__(self, merges: _Merges, tokens: np.ndarray):
        self.merges, self.tokens = merges, tokens
        self.following = np.arange(1, len(tokens) + 1, dtype=np.int32)
        self.preceding = self.following - 2
        self.offers = np.full(len(tokens), _NO_TOKEN, np.int32)
        self.index: dict[int, bytearray] = {}
        self.pending: list[int] = []
        for start in range(0, len(tokens) - 1, _POSITIONS_PER_STEP):
            self._enter(
                np.arange(
                    start,
                    min(start + _POSITIONS_PER_STEP, len(tokens) - 1),
                    dtype=np.int32,
                )
            )

    def run(self) -> np.ndarray:
        """Apply all available merges, lowest rank first."""
        while self.pending:
            rank = heapq.heappop(self.pending)
            positions = np.frombuffer(self.index.pop(rank), np.int32)
            positions = positions[self.offers[positions] == rank]
            if len(positions):
                self._merge(rank, self._leftmost_disjoint(np.sort(positions)))
        return self.tokens

    def _enter(self, positions: np.ndarray) -> None:
        """Index the pairs that start at these positions."""
        pairs = (
            self.tokens[positions].astype(np.int64) << 32
            | self.tokens[self.following[positions]]
        )
        mergeable, merge_indices = find_in_sorted(self.merges.pairs, pairs)
        self.offers[positions] = _NO_TOKEN
        order = np.argsort(self.merges.ranks[merge_indices])
        positions = positions[mergeable[order]]
        ranks = self.merges.ranks[merge_indices[order]]
        self.offers[positions] = ranks
        rank_offsets = run_offsets(ranks)
        entries = positions.tobytes()
        byte_offsets = (rank_offsets * positions.itemsize).tolist()
        for rank, start, end in zip(
            ranks[rank_offsets[:-1]].tolist(), byte_offsets, byte_offsets[1:]
        ):
            if rank not in self.index:
                self.index[rank] = bytearray()
                heapq.heappush(self.pending, rank)
            self.index[rank] += entries[start:end]

    def _leftmost_disjoint(self, positions: np.ndarray) -> np.ndarray:
        """Select the leftmost non-overlapping pairs. In a run of equal tokens, only every other pair merges."""
        indices = np.arange(len(positions))
        overlaps = np.append(False, self.following[positions[:-1]] == positions[1:])
        return positions[
            (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
        ]

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right_positions = self.following[positions]
        successors = self.following[right_positions]
        self.tokens[positions] = rank
        self.tokens[right_positions] = self.offers[right_positions] = _NO_TOKEN
        self.following[positions], self.preceding[successors] = successors, positions
        predecessors = self.preceding[positions]
        self._enter(
            np.concatenate(
                [
                    positions,
                    predecessors[np.append(True, predecessors[1:] != positions[:-1])],
                ]
            )
        )


def _encode_words(merges: _Merges, words: pa.Array) -> pa.ListArray:
    """Return the token ids of each word. Words already in the vocabulary map directly to their id."""
    data, offsets = from_binary(words)
    whole_word_ids = (
        pc.index_in(words, merges.spellings).fill_null(_NO_TOKEN).to_numpy()
    )
    lengths = np.where(whole_word_ids == _NO_TOKEN, np.diff(offsets), 0)
    token_offsets = lengths_to_offsets(np.maximum(lengths, 1) + 1)
    tokens = np.full(token_offsets[-1] + 1, _NO_TOKEN, np.int32)
    tokens[token_offsets[:-1] + 1] = whole_word_ids
    tokens[concat_ranges(token_offsets[:-1] + 1, lengths)] = merges.byte_ids[
        data[concat_ranges(offsets[:-1], lengths)]
    ]
    tokens = _MergeState(merges, tokens).run()
    is_token = tokens != _NO_TOKEN
    return to_list_array(
        tokens[is_token].astype(np.uint32),
        lengths_to_offsets(row_sums(is_token, token_offsets)),
    )


def _encode_strings(merges: _Merges, pattern: str, strings: pa.Array) -> pa.ListArray:
    split = regex.compile(pattern).findall
    chunks = (
        strings.slice(start, _STRINGS_PER_STEP)
        for start in range(0, len(strings) + 1, _STRINGS_PER_STEP)
    )
    matches = [
        pa.array(
            map(split, chunk.to_numpy(zero_copy_only=False)),
            pa.list_(pa.large_binary()),
        )
        for chunk in chunks
    ]
    words, word_offsets = from_list_array(pa.concat_arrays(matches))
    words = words.dictionary_encode()
    ids, id_offsets = from_list_array(
        _encode_words(merges, words.dictionary).take(words.indices)
    )
    return to_list_array(ids, id_offsets[word_offsets])


def encode(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, packed as little-endian unsigned 32-bit integers.

    Every match of ``pattern`` is a word and is encoded independently; there are no special tokens. Each task
    deduplicates the words in a shard of documents and applies the merges to all of them in rank order,
    so there is no shuffle and the ids do not depend on partitioning.

    Null or empty text yields no ids. Every row is encoded, regardless of its id or word lengths.
    Letters and digits are defined by the Unicode version that the ``regex`` library supports.
    """
    merges = _Merges.of(read_ranks(ranks_path))

    def encode_shard(shard: pa.RecordBatch) -> list:
        presplit = pattern == SPLIT_PATTERN
        ids = encode_by_fragments(
            shard["text"],
            lambda strings: _encode_strings(merges, pattern, strings),
            presplit,
        )
        return [shard["doc_id"], ids]

    return map_batches(
        select_id_and_text(docs), encode_shard, "doc_id long, ids binary", _SHARD_BYTES
    )


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. Null ids yield no bytes; an unknown id fails the job."""
    token_bytes = _token_bytes_by_id(read_ranks(ranks_path))
    limit_arrow_batch_size(encoded.sparkSession)

    @F.arrow_udf("binary")
    def decode_ids(packed: pa.Array) -> pa.Array:
        ids, id_offsets = from_binary(packed, ID_TYPE)
        tokens = token_bytes.take(pa.array(ids, mask=ids >= len(token_bytes)))
        if tokens.null_count:
            raise ValueError("the rank file lacks some of the ids")
        data, byte_offsets = from_binary(tokens)
        return to_binary(data, byte_offsets[id_offsets]).cast(pa.binary())

    return encoded.withColumn("decoded", decode_ids("ids"))
