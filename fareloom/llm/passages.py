"""Near-duplicate passage detection across documents using compact windows (Peng, Wang and Deng, 2023).

For a given hash function, all passages of a document with the same minimum shingle share a MinHash, and a
single node of the document's Cartesian tree represents them all. A document of n words therefore needs only
about 2n / ``min_words`` rows per hash function, and passages are never enumerated individually.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.llm.alignment import Excerpts, find_similar_spans
from fareloom.llm.arrays import (
    lengths_to_offsets,
    coverage_mask,
    from_binary,
    from_list_array,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
    to_binary,
    to_list_array,
    to_struct_list_array,
)
from fareloom.llm.batches import eager_shuffle_cleanup, map_batches
from fareloom.llm.corpus import (
    select_id_and_text,
    merge_spans,
    deduplicate_by_id,
    replace_spans,
)
from fareloom.llm.excerpt_join import join_similar_spans, find_skewed_keys
from fareloom.llm.occurrences import (
    find_repeated_positions,
    find_repeated_spans,
    find_merged_repeated_spans,
)
from fareloom.llm.words import Words
from fareloom.operators.frames import union_all
from fareloom.sources.scratch import (
    Materializer,
    materialize,
    materialize_lookup,
    working_tables,
)

# Number of shingles per block when fetching source documents for verification.
_BLOCK_SIZE = 128

# Bytes of input text per bucket, which corresponds to about a million windows.
_TEXT_BYTES_PER_BUCKET = 24 << 20

# Excerpts are compared in slices of roughly the corpus size, with this lower bound for small corpora.
_MIN_SLICE_BYTES = 64 << 20

# Multiplicative hash for 32-bit positions, and the modular inverse that recovers them.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint32(pow(int(_HASH_MULTIPLIER), -1, 1 << 32))

_EXCERPT_SCHEMA = "key long, doc_id long, origin int, shingles binary"
_OFFERS_SCHEMA = "doc_id long, shingles binary, offers array<struct<key: long, origin: int, digest: long, at: int, size: int>>"


@dataclass(frozen=True)
class PassageDedupConfig:
    """Similarity threshold and MinHash settings for passage deduplication.

    Two passages of ``min_words`` words match if the Jaccard similarity of their ``shingle_words``-word shingles
    is at least ``similarity``. They are compared if at least ``min_agreeing`` of ``hashes`` MinHashes agree.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 5
    min_agreeing: int = 2

    def __post_init__(self):
        if not (
            1 <= self.shingle_words < self.min_words
            and 1 <= self.min_agreeing <= self.hashes
        ):
            raise ValueError(
                "need 1 <= shingle_words < min_words and 1 <= min_agreeing <= hashes"
            )
        if self.similarity <= 0:
            raise ValueError("the similarity must be positive")

    @property
    def width(self) -> int:
        """The number of shingles in the shortest passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def slack(self) -> int:
        """The maximum number of shingles by which edits can lengthen or shift a passage that still matches."""
        return math.ceil(self.width / self.similarity) - self.width


def compact_windows(hashes: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return rows ``left``, ``centre`` and ``right`` for the Cartesian tree nodes spanning at least ``width`` hashes.

    ``centre`` is the position of the minimum hash in ``[left, right)``. The trees of all documents are built
    together, level by level. Ties are broken by hashed position, which keeps the tree of a repetitive text shallow.
    """
    positions = np.arange(len(hashes), dtype=np.uint32)
    ranks = np.append(
        hashes >> np.uint64(32) << np.uint64(32) | positions * _HASH_MULTIPLIER,
        np.uint64(0),
    )
    spans = np.column_stack([offsets[:-1], offsets[1:]])
    nodes = [np.empty((3, 0), np.int64)]
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= width]):
        left, right = spans.T
        centre = (
            np.minimum.reduceat(ranks, spans.ravel())[::2].astype(np.uint32)
            * _HASH_MULTIPLIER_INVERSE
        ).astype(np.int64)
        nodes.append(np.stack([left, centre, right]))
        spans = np.column_stack([left, centre, centre + 1, right]).reshape(-1, 2)
    return np.concatenate(nodes, axis=1)


def _minhash_windows(batch: pa.RecordBatch, rules: PassageDedupConfig) -> np.ndarray:
    """Return the MinHash, document index, start, end and lead of each window.

    A window is the range of word positions at which the minimum-length passages with that MinHash start.
    The lead is the distance from the start to the anchor, the first shingle in those passages with that hash.
    If that shingle recurs at a fixed interval, one window covers all its occurrences.
    """
    shingles, offsets = Words.of(batch["text"]).shingles(rules.shingle_words)
    windows = []
    for seed in mix64(np.arange(rules.hashes)):
        hashes = mix64(shingles ^ seed)
        nodes = compact_windows(hashes, offsets, rules.width)
        left, centre, right = nodes[:, np.argsort(nodes[1])]
        doc_idx = np.searchsorted(offsets, centre, "right") - 1
        keys = hashes[centre]
        starts = np.maximum(left, centre - rules.width + 1)
        ends = np.minimum(centre, right - rules.width) + 1
        runs = run_offsets(doc_idx, keys)
        doc_idx = doc_idx[runs[:-1]]
        keys = keys[runs[:-1]]
        starts = starts[runs[:-1]]
        ends = ends[runs[1:] - 1]

        lengths = ends - starts + rules.width - 1
        positions = concat_ranges(starts, lengths)
        hits = np.flatnonzero(hashes[positions] == np.repeat(keys, lengths))
        run_idx = np.searchsorted(lengths_to_offsets(lengths), hits, "right") - 1
        anchors = positions[hits]
        starts = np.where(
            np.diff(run_idx, prepend=-1) > 0, starts[run_idx], np.roll(anchors, 1) + 1
        )
        ends = np.minimum(anchors + 1, ends[run_idx])
        run_idx, anchors, starts, ends = np.stack([run_idx, anchors, starts, ends])[
            :, starts < ends
        ]
        groups = run_offsets(run_idx, ends - starts)
        run_idx = run_idx[groups[:-1]]
        anchors = anchors[groups[:-1]]
        starts = starts[groups[:-1]]
        ends = ends[groups[1:] - 1]
        doc_starts = offsets[doc_idx[run_idx]]
        windows.append(
            [
                keys[run_idx].view(np.int64),
                doc_idx[run_idx],
                starts - doc_starts,
                ends - doc_starts,
                anchors - starts,
            ]
        )
    return np.concatenate(windows, axis=1)


def _flatten_records(lists: pa.ListArray) -> list[np.ndarray]:
    """Flatten lists of structs into each struct's parent row index, followed by one array per field."""
    records, offsets = from_list_array(lists)
    return [
        offsets_to_row_indices(offsets),
        *(field.to_numpy().astype(np.int64) for field in records.flatten()),
    ]


def _find_agreeing_intervals(
    batch: pa.RecordBatch, rules: PassageDedupConfig
) -> tuple[np.ndarray, ...]:
    """Interval-join the links to find the shingle ranges where at least ``min_agreeing`` of them overlap.

    Returns the document index, source id, shift, start and end of each range. Adding the shift to a position
    gives the corresponding position in the source. Links are merged only if their shifts are equal.
    """
    doc_idx, source_ids, starts, ends, shifts, _ = _flatten_records(batch["links"])
    pair_idx = offsets_to_row_indices(run_offsets(doc_idx, source_ids))
    start_keys = pair_idx << 32 | starts
    end_keys = pair_idx << 32 | ends
    overlap_counts = np.searchsorted(start_keys, start_keys, "right") - np.searchsorted(
        np.sort(end_keys), start_keys, "right"
    )
    overlap_starts = start_keys[overlap_counts >= rules.min_agreeing]
    agreeing = np.flatnonzero(
        np.searchsorted(overlap_starts, end_keys)
        > np.searchsorted(overlap_starts, start_keys)
    )
    agreeing = agreeing[np.lexsort([shifts[agreeing], pair_idx[agreeing]])]
    diagonals = (
        offsets_to_row_indices(run_offsets(pair_idx[agreeing], shifts[agreeing])) << 32
    )
    max_ends = np.maximum.accumulate(
        diagonals | ends[agreeing] + rules.width - 1 + rules.slack
    )
    merged_offsets = run_offsets(
        np.cumsum((diagonals | starts[agreeing]) > np.roll(max_ends, 1))
    )
    first = agreeing[merged_offsets[:-1]]
    return (
        doc_idx[first],
        source_ids[first],
        shifts[first],
        starts[first],
        max_ends[merged_offsets[1:] - 1] & 0xFFFFFFFF,
    )


def _source_intervals(
    shifts: np.ndarray, starts: np.ndarray, ends: np.ndarray, slack: int
) -> tuple[np.ndarray, ...]:
    """Return the starts and ends of the corresponding source intervals, padded by ``slack``."""
    return np.maximum(starts + shifts - slack, 0), ends + shifts + slack


def _candidate_blocks(batch: pa.RecordBatch, rules: PassageDedupConfig) -> list:
    """Return the source blocks needed to verify each document's candidate intervals."""
    doc_idx, source_ids, *intervals = _find_agreeing_intervals(batch, rules)
    starts, ends = _source_intervals(*intervals, rules.slack)
    pair_offsets = run_offsets(doc_idx, source_ids)
    first = starts // _BLOCK_SIZE
    last = (ends - 1) // _BLOCK_SIZE
    block_keys = np.unique(
        concat_ranges(
            offsets_to_row_indices(pair_offsets) << 32 | first, last - first + 1
        )
    )
    return [
        batch["doc_id"].take(doc_idx[pair_offsets[block_keys >> 32]]),
        source_ids[pair_offsets[block_keys >> 32]],
        block_keys & 0xFFFFFFFF,
    ]


def _slice_excerpts(
    shingles: np.ndarray,
    offsets: np.ndarray,
    doc_idx: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> Excerpts:
    """Extract the shingles of each interval, clipped to its document's boundaries."""
    starts = np.maximum(starts, 0)
    lengths = np.minimum(ends, np.diff(offsets)[doc_idx]) - starts
    return Excerpts(
        shingles[concat_ranges(offsets[doc_idx] + starts, lengths)],
        lengths_to_offsets(lengths),
        starts,
    )


def _fetch_source_blocks(
    docs: DataFrame, block_requests: DataFrame, rules: PassageDedupConfig
) -> DataFrame:
    """Fetch the ``blocks`` of source shingles requested by each document, extracting each block only once."""
    blocks_by_source = block_requests.groupBy(F.col("source_id").alias("doc_id")).agg(
        F.collect_set("block").alias("blocks")
    )

    def extract_blocks(batch: pa.RecordBatch) -> list:
        shingles, offsets = Words.of(batch["text"]).shingles(rules.shingle_words)
        blocks, block_offsets = from_list_array(batch["blocks"])
        doc_idx = offsets_to_row_indices(block_offsets)
        starts = offsets[doc_idx] + blocks.to_numpy() * _BLOCK_SIZE
        lengths = np.clip(offsets[doc_idx + 1] - starts, 0, _BLOCK_SIZE)
        return [
            batch["doc_id"].take(doc_idx),
            blocks,
            to_binary(
                shingles[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
            ),
        ]

    blocks = map_batches(
        docs.join(blocks_by_source, "doc_id"),
        extract_blocks,
        "source_id long, block long, shingles binary",
    )
    sorted_blocks = F.sort_array(
        F.collect_list(F.struct("source_id", "block", "shingles"))
    )
    return (
        block_requests.join(blocks, ["source_id", "block"])
        .groupBy("doc_id")
        .agg(sorted_blocks.alias("blocks"))
    )


def _verify_candidates(batch: pa.RecordBatch, rules: PassageDedupConfig) -> list:
    """Return each document's spans that match a source, and the keys of its unresolved passages.

    A passage is unresolved if no span fully covers it although enough of its MinHashes occurred earlier,
    so it may still match another source.
    """
    words = Words.of(batch["text"])
    shingles, offsets = words.shingles(rules.shingle_words)
    doc_idx, source_ids, shifts, starts, ends = _find_agreeing_intervals(batch, rules)
    blocks, block_offsets = from_list_array(batch["blocks"])
    source_shingles, source_offsets = from_binary(blocks.field("shingles"), np.uint64)
    # Blocks and intervals contain the same (document, source) pairs in the same order.
    block_pairs = (
        offsets_to_row_indices(
            run_offsets(
                offsets_to_row_indices(block_offsets),
                blocks.field("source_id").to_numpy(),
            )
        )
        << 32
    )
    interval_pairs = offsets_to_row_indices(run_offsets(doc_idx, source_ids)) << 32
    positions = concat_ranges(
        block_pairs | blocks.field("block").to_numpy() * _BLOCK_SIZE,
        np.diff(source_offsets),
    )
    source_starts, source_ends = _source_intervals(shifts, starts, ends, rules.slack)
    low = np.searchsorted(positions, interval_pairs | source_starts)
    high = np.searchsorted(positions, interval_pairs | source_ends)
    source_excerpts = Excerpts(
        source_shingles[concat_ranges(low, high - low)],
        lengths_to_offsets(high - low),
        source_starts - shifts,
    )
    doc_excerpts = _slice_excerpts(shingles, offsets, doc_idx, starts, ends)
    interval_idx, first, last = find_similar_spans(
        doc_excerpts, source_excerpts, rules.width, rules.similarity, rules.slack
    )
    word_shifts = (words.bounds[doc_idx] + starts)[interval_idx]
    first = first + word_shifts
    last = last + word_shifts + rules.shingle_words - 1
    doc_idx, starts, ends = words.character_spans(first, last)

    link_doc_idx, _, link_starts, link_ends, _, keys = _flatten_records(batch["links"])
    link_starts = words.bounds[link_doc_idx] + link_starts
    link_ends = words.bounds[link_doc_idx] + link_ends
    candidates = np.flatnonzero(
        coverage_mask(len(words.codes), link_starts, link_ends, rules.min_agreeing)
    )
    uncovered_cumsum = lengths_to_offsets(~coverage_mask(len(words.codes), first, last))
    candidates = candidates[
        uncovered_cumsum[candidates + rules.min_words - 1]
        > uncovered_cumsum[candidates]
    ]
    is_unresolved = np.searchsorted(candidates, link_ends) > np.searchsorted(
        candidates, link_starts
    )
    rows = np.arange(len(batch) + 1)
    return [
        batch["doc_id"],
        to_struct_list_array(
            np.searchsorted(doc_idx, rows),
            start=starts,
            end=ends,
            source_id=source_ids[interval_idx],
        ),
        to_list_array(
            keys[is_unresolved], np.searchsorted(link_doc_idx[is_unresolved], rows)
        ),
    ]


def _hash_passages(
    batch: pa.RecordBatch, rules: PassageDedupConfig
) -> tuple[np.ndarray, ...]:
    """Return the content hash and span of each passage whose windows are all in its document's ``windows``."""
    words = Words.of(batch["text"])
    passage_hashes, offsets = words.shingles(rules.min_words)
    doc_idx, starts, ends, _, _ = _flatten_records(batch["windows"])
    selected = np.flatnonzero(
        coverage_mask(
            len(passage_hashes),
            offsets[doc_idx] + starts,
            offsets[doc_idx] + ends,
            rules.hashes,
        )
    )
    first_words = (
        selected + (words.bounds - offsets)[offsets_to_row_indices(offsets)[selected]]
    )
    spans = words.character_spans(first_words, first_words + rules.min_words - 1)
    return passage_hashes[selected].view(np.int64), *spans, np.zeros_like(selected)


def _overlapping_combinations(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return one row of indices per combination of ``size`` overlapping intervals. Input must be sorted by start."""
    combinations = np.arange(len(starts))[:, None]
    for _ in range(size - 1):
        next_idx = combinations[:, -1] + 1
        counts = np.searchsorted(starts, ends[combinations].min(axis=1)) - next_idx
        combinations = np.column_stack(
            [np.repeat(combinations, counts, axis=0), concat_ranges(next_idx, counts)]
        )
    return combinations


def _overlap_keys(batch: pa.RecordBatch, rules: PassageDedupConfig) -> list:
    """Return each overlap's join key, document id and index within the document. Needs ``windows`` but not the text."""
    doc_idx, starts, ends, _, keys = _flatten_records(batch["windows"])
    combinations = _overlapping_combinations(
        doc_idx << 32 | starts, doc_idx << 32 | ends, rules.min_agreeing
    )
    doc_idx = doc_idx[combinations[:, 0]]
    overlap_idx = np.arange(len(doc_idx)) - np.searchsorted(doc_idx, doc_idx)
    return [keys[combinations].sum(axis=1), batch["doc_id"].take(doc_idx), overlap_idx]


def _find_window_overlaps(
    batch: pa.RecordBatch,
    shingles: np.ndarray,
    offsets: np.ndarray,
    rules: PassageDedupConfig,
) -> tuple:
    """Return the document index, keys, start, end and anchor of every overlap of ``min_agreeing`` ``windows``.

    Two passages share enough MinHashes if and only if they start in overlaps with the same keys. The anchor
    comes from the window with the smallest key. Positions are relative to the whole batch.
    """
    doc_idx, starts, ends, leads, keys = _flatten_records(batch["windows"])
    starts = offsets[doc_idx] + starts
    ends = offsets[doc_idx] + ends
    combinations = _overlapping_combinations(starts, ends, rules.min_agreeing)
    min_key_idx = combinations[
        np.arange(len(combinations)), keys[combinations].argmin(axis=1)
    ]
    anchors = (starts + leads)[min_key_idx]
    starts = starts[combinations[:, -1]]
    ends = ends[combinations].min(axis=1)
    before_start = np.flatnonzero(anchors < starts)
    matches_anchor = (
        shingles[starts[before_start, None] + np.arange(rules.width)]
        == shingles[anchors[before_start, None]]
    )
    anchors[before_start] = starts[before_start] + matches_anchor.argmax(axis=1)
    return doc_idx[min_key_idx], keys[combinations], starts, ends, anchors


def _max_passage_ends(
    offsets: np.ndarray,
    doc_idx: np.ndarray,
    ends: np.ndarray,
    rules: PassageDedupConfig,
) -> np.ndarray:
    """Return the maximum end positions of passages that start before ``ends``."""
    return np.minimum(ends + rules.width - 1 + rules.slack, offsets[doc_idx + 1])


def _overlap_shingles(
    batch: pa.RecordBatch, rules: PassageDedupConfig
) -> tuple[np.ndarray, ...]:
    """Return the hash, document index and position of each shingle in the passages that start in an overlap."""
    shingles, offsets = Words.of(batch["text"]).shingles(rules.shingle_words)
    doc_idx, _, starts, ends, _ = _find_window_overlaps(batch, shingles, offsets, rules)
    selected = np.flatnonzero(
        coverage_mask(
            len(shingles), starts, _max_passage_ends(offsets, doc_idx, ends, rules)
        )
    )
    doc_idx = offsets_to_row_indices(offsets)[selected]
    return shingles[selected].view(np.int64), doc_idx, selected - offsets[doc_idx]


def _unpack_repeats(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Decode ``repeats`` into document indices, positions and flags for shingles seen in an earlier document."""
    packed, offsets = from_binary(batch["repeats"], np.int32)
    return offsets_to_row_indices(offsets), packed >> 1, packed & 1


def _build_probes(batch: pa.RecordBatch, rules: PassageDedupConfig) -> list:
    """Build a probe excerpt per overlap from its remaining candidate passages.

    A passage is a candidate if ``spans`` does not fully cover it and it would meet the similarity threshold
    if all its previously seen shingles matched.
    """
    words = Words.of(batch["text"])
    shingles, offsets = words.shingles(rules.shingle_words)
    word_shifts = words.bounds - offsets
    word_idx = np.arange(len(words.codes))
    word_doc_idx, word_starts, word_ends = words.character_spans(word_idx, word_idx)
    doc_idx, *endpoints = _flatten_records(batch["spans"])
    endpoints = (
        np.searchsorted(word_doc_idx << 32 | word_starts, doc_idx << 32 | endpoint)
        for endpoint in endpoints
    )
    uncovered_cumsum = lengths_to_offsets(~coverage_mask(len(word_idx), *endpoints))

    doc_idx, positions, in_earlier_doc = _unpack_repeats(batch)
    seen = (doc_idx << 32 | offsets[doc_idx] + positions)[in_earlier_doc > 0]
    last = np.searchsorted(seen, seen + rules.width - 1)
    first = np.flatnonzero(last < len(seen))
    last = last[first]
    candidates = seen[
        first[last - first + 1 >= rules.similarity * (seen[last] - seen[first] + 1)]
    ]
    first_words = (candidates & 0xFFFFFFFF) + word_shifts[candidates >> 32]
    candidates = (
        candidates[
            uncovered_cumsum[first_words + rules.min_words]
            > uncovered_cumsum[first_words]
        ]
        & 0xFFFFFFFF
    )

    doc_idx, keys, starts, ends, anchors = _find_window_overlaps(
        batch, shingles, offsets, rules
    )
    low = np.searchsorted(candidates, starts)
    high = np.searchsorted(candidates, ends)
    selected = np.flatnonzero(high > low)
    doc_idx, keys, starts = doc_idx[selected], keys[selected], candidates[low[selected]]
    lengths = (
        _max_passage_ends(offsets, doc_idx, candidates[high[selected] - 1] + 1, rules)
        - starts
    )
    return [
        keys.sum(axis=1),
        batch["doc_id"].take(doc_idx),
        starts - anchors[selected],
        to_binary(
            shingles[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        ),
        starts - offsets[doc_idx],
    ]


def _build_offers(batch: pa.RecordBatch, rules: PassageDedupConfig) -> list:
    """Return each document's source shingles and its ``offers``, one range of those shingles per ``wanted`` overlap.

    Offers are the source excerpts that later passages are compared with. Shingles that occur nowhere else are
    zeroed and trimmed from both ends, so excerpts that differ only in those shingles have the same digest.
    Excerpts too short to match any passage are dropped.
    """
    shingles, offsets = Words.of(batch["text"]).shingles(rules.shingle_words)
    doc_idx, positions, _ = _unpack_repeats(batch)
    repeated = offsets[doc_idx] + positions
    masked_shingles = np.zeros_like(shingles)
    masked_shingles[repeated] = shingles[repeated]
    overlaps = _find_window_overlaps(batch, shingles, offsets, rules)
    overlap_idx, overlap_offsets = from_list_array(batch["wanted"])
    requested = (
        np.searchsorted(overlaps[0], offsets_to_row_indices(overlap_offsets))
        + overlap_idx.to_numpy()
    )
    doc_idx, keys, starts, ends, anchors = (values[requested] for values in overlaps)
    low = np.searchsorted(repeated, starts)
    high = np.searchsorted(repeated, _max_passage_ends(offsets, doc_idx, ends, rules))
    selected = np.flatnonzero(high - low >= rules.similarity * rules.width)
    doc_idx = doc_idx[selected]
    starts = repeated[low[selected]]
    sizes = repeated[high[selected] - 1] + 1 - starts
    digests = row_sums(
        mix64(
            masked_shingles.view(np.int64)[concat_ranges(starts, sizes)]
            + concat_ranges(-sizes, sizes)
        ),
        lengths_to_offsets(sizes),
    )
    covered = np.flatnonzero(coverage_mask(len(shingles), starts, starts + sizes))
    covered_offsets = np.searchsorted(covered, offsets)
    offers = to_struct_list_array(
        np.searchsorted(doc_idx, np.arange(len(batch) + 1)),
        key=keys[selected].sum(axis=1),
        origin=starts - anchors[selected],
        digest=digests.view(np.int64),
        at=np.searchsorted(covered, starts) - covered_offsets[doc_idx],
        size=sizes,
    )
    return [
        batch["doc_id"],
        to_binary(masked_shingles[covered], covered_offsets),
        offers,
    ]


def _slice_offer_excerpts(batch: pa.RecordBatch, part: int, slices: int) -> list:
    """Expand the ``offers`` in one slice of the key space into excerpts, each with its own copy of the shingles."""
    shingles, offsets = from_binary(batch["shingles"], np.uint64)
    offers = np.stack(_flatten_records(batch["offers"]))
    doc_idx, keys, origins, starts, sizes = offers[:, offers[1] % slices == part]
    excerpts = to_binary(
        shingles[concat_ranges(offsets[doc_idx] + starts, sizes)],
        lengths_to_offsets(sizes),
    )
    return [keys, batch["doc_id"].take(doc_idx), origins, excerpts]


def _to_code_point_spans(batch: pa.RecordBatch, rules: PassageDedupConfig) -> list:
    """Convert each document's ``stretches`` from shingle positions to code point spans."""
    words = Words.of(batch["text"])
    doc_idx, first, last, source_ids = _flatten_records(batch["stretches"])
    first = words.bounds[doc_idx] + first
    last = words.bounds[doc_idx] + last + rules.shingle_words - 1
    _, starts, ends = words.character_spans(first, last)
    return [batch["doc_id"].take(doc_idx), starts, ends, source_ids]


def _join_documents(per_doc: DataFrame, docs: DataFrame) -> DataFrame:
    """Join materialized rows for a subset of the documents back to those documents."""
    return docs.join(
        materialize_lookup(per_doc.select("doc_id")), "doc_id", "left_semi"
    ).join(per_doc, "doc_id")


def _compare_with_earliest(
    docs: DataFrame,
    rules: PassageDedupConfig,
    num_buckets: int,
    materialize_output: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return the spans that match the earliest document with their MinHashes, and the remaining candidates.

    Candidates are the documents with at least ``min_agreeing`` ``windows`` whose key belongs to an unresolved passage.
    """
    shift = (F.col("source_anchor") - F.col("start") - F.col("lead")).alias("shift")
    sorted_links = F.sort_array(
        F.collect_list(F.struct("source_id", "start", "end", shift, "key"))
    )
    verified_schema = "doc_id long, spans array<struct<start: int, end: int, source_id: long>>, open_keys array<long>"
    with working_tables(docs.sparkSession) as materialize_temp:
        shared_windows = find_repeated_spans(
            docs, partial(_minhash_windows, rules=rules), num_buckets, materialize_temp
        )
        links = materialize_temp(
            shared_windows.filter("source_id < doc_id")
            .repartition("doc_id")
            .groupBy("doc_id")
            .agg(sorted_links.alias("links"))
        )
        block_requests = map_batches(
            links,
            partial(_candidate_blocks, rules=rules),
            "doc_id long, source_id long, block long",
        )
        verification_input = docs.join(links, "doc_id").join(
            _fetch_source_blocks(docs, materialize_temp(block_requests), rules),
            "doc_id",
            "left",
        )
        verified = materialize_output(
            map_batches(
                verification_input,
                partial(_verify_candidates, rules=rules),
                verified_schema,
            )
        )

        unresolved_keys = materialize_temp(
            verified.select(F.explode("open_keys").alias("key")).distinct()
        )
        unresolved_by_doc = (
            shared_windows.join(unresolved_keys, "key", "left_semi")
            .repartition("doc_id")
            .groupBy("doc_id")
        )
        windows = unresolved_by_doc.agg(
            F.sort_array(F.collect_list(F.struct("start", "end", "lead", "key"))).alias(
                "windows"
            )
        )
        candidates = materialize_output(
            _join_documents(
                materialize_temp(
                    windows.filter(F.size("windows") >= rules.min_agreeing)
                ),
                docs,
            )
        )
    return verified.select("doc_id", F.inline("spans")), candidates


def _with_exact_repeats(
    spans: DataFrame, candidates: DataFrame, rules: PassageDedupConfig, num_buckets: int
) -> DataFrame:
    """Merge ``spans`` with the candidates' passages that occur word for word in an earlier document."""
    exact_spans = find_merged_repeated_spans(
        candidates, partial(_hash_passages, rules=rules), num_buckets
    )
    return materialize(
        merge_spans(spans.union(exact_spans), F.min("source_id").alias("source_id"))
    )


def _find_repeated_shingles(
    candidates: DataFrame,
    rules: PassageDedupConfig,
    num_buckets: int,
    materialize_output: Materializer,
) -> DataFrame:
    """Encode each candidate's repeated shingles in ``repeats`` as 2 * position, plus 1 if seen in an earlier document."""
    repeats = materialize_output(
        find_repeated_positions(
            candidates, partial(_overlap_shingles, rules=rules), num_buckets
        )
    )
    # Force a sort-merge join: runs of positions are far larger in memory than on disk, so auto-broadcast is unsafe.
    return repeats.hint("merge")


def _find_probed_overlaps(
    candidates: DataFrame, probes: DataFrame, rules: PassageDedupConfig
) -> DataFrame:
    """List in ``wanted`` the indices of each candidate's overlaps whose key matches a probe from a later document."""
    schema = "key long, doc_id long, number int"
    overlaps = map_batches(
        candidates.select("doc_id", "windows"),
        partial(_overlap_keys, rules=rules),
        schema,
    )
    latest_by_key = probes.groupBy("key").agg(F.max("doc_id").alias("latest"))
    probed_overlaps = overlaps.join(latest_by_key, "key").filter("doc_id < latest")
    return (
        probed_overlaps.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("number").alias("wanted"))
    )


def _deduplicate_offers(
    probed_docs: DataFrame, rules: PassageDedupConfig, materialize_output: Materializer
) -> DataFrame:
    """Return each source's ``shingles`` and ``offers``, keeping duplicate offers only in the earliest document."""
    with working_tables(probed_docs.sparkSession) as materialize_temp:
        sources = materialize_temp(
            map_batches(
                probed_docs, partial(_build_offers, rules=rules), _OFFERS_SCHEMA
            )
        )
        duplicate_groups = sources.select("doc_id", F.inline("offers")).groupBy(
            "key", "origin", "digest", "size"
        )
        earliest = duplicate_groups.agg(
            F.min(F.struct("doc_id", "at")).alias("first")
        ).select("key", "origin", "size", "first.*")
        offer_list = F.collect_list(F.struct("key", "origin", "at", "size")).alias(
            "offers"
        )
        offers = earliest.repartition("doc_id").groupBy("doc_id").agg(offer_list)
        return materialize_output(
            sources.drop("offers").join(offers.hint("merge"), "doc_id")
        )


def _slice_count(num_excerpts: int, text_bytes: int, rules: PassageDedupConfig) -> int:
    excerpt_bytes = (rules.width + rules.slack) * np.dtype(np.uint64).itemsize
    return 1 + num_excerpts * excerpt_bytes // max(text_bytes, _MIN_SLICE_BYTES)


def _find_near_repeats(
    sources: DataFrame, probes: DataFrame, rules: PassageDedupConfig, text_bytes: int
) -> DataFrame:
    """Materialize each document's ``stretches``, the ranges of its probes that match an earlier source excerpt.

    Excerpts overlap and can add up to many times the size of their documents, so they are extracted,
    compared and cleaned up one slice of the key space at a time.
    """
    source_keys = sources.select(F.explode("offers.key").alias("key"))
    skewed_keys = find_skewed_keys(probes, source_keys)
    slices = _slice_count(probes.count() + source_keys.count(), text_bytes, rules)
    matches = []
    for part in range(slices):
        source_excerpts = map_batches(
            sources,
            partial(_slice_offer_excerpts, part=part, slices=slices),
            _EXCERPT_SCHEMA,
        )
        probe_excerpts = probes.filter(F.pmod("key", F.lit(slices)) == part)
        matches.append(
            materialize(
                join_similar_spans(
                    probe_excerpts,
                    source_excerpts,
                    rules.width,
                    rules.similarity,
                    rules.slack,
                    skewed_keys,
                )
            )
        )
    shingle_span = F.struct(
        F.col("place") + F.col("first"), F.col("place") + F.col("last"), "source_id"
    )
    return materialize(
        union_all(matches)
        .groupBy("doc_id")
        .agg(F.collect_set(shingle_span).alias("stretches"))
    )


def find_repeated_passages(
    docs: DataFrame, rules: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Find spans whose passages are exact or near duplicates of a passage in a document with a smaller id.

    Each row has ``doc_id``, ``start`` and exclusive ``end`` in code points, and the ``source_id`` of one matching
    document. Words are split on whitespace and compared exactly.

    Each window is linked to the earliest window with the same MinHash, so a passage shared by a million documents
    produces a million links. Where enough links to one source overlap, the two intervals are compared. Any
    passage still unresolved is compared with every distinct earlier passage that shares ``min_agreeing``
    MinHashes, unless too few of its shingles occurred earlier for a match to be possible. All exact duplicates
    are found, there are no false positives, and near duplicates are found with high probability.

    Null and short texts have no passages, and duplicates within a document are ignored. Rows with a null
    id are dropped and the rest are deduplicated by id.
    """
    docs = deduplicate_by_id(select_id_and_text(docs))
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = max(num_partitions, math.ceil(text_bytes / _TEXT_BYTES_PER_BUCKET))

    # Several intermediate tables are about as large as the corpus, so drop each one right after its last use.
    with eager_shuffle_cleanup(docs.sparkSession):
        with working_tables(docs.sparkSession) as materialize_for_comparison:
            with working_tables(docs.sparkSession) as materialize_for_probing:
                spans, candidates = _compare_with_earliest(
                    docs, rules, num_buckets, materialize_for_probing
                )
                confirmed_spans = _with_exact_repeats(
                    spans, candidates, rules, num_buckets
                )
                with_repeats = candidates.join(
                    _find_repeated_shingles(
                        candidates, rules, num_buckets, materialize_for_probing
                    ),
                    "doc_id",
                )
                spans_by_doc = confirmed_spans.groupBy("doc_id").agg(
                    F.collect_list(F.struct("start", "end")).alias("spans")
                )
                probe_input = with_repeats.join(spans_by_doc, "doc_id", "left")
                probes = materialize_for_comparison(
                    map_batches(
                        probe_input,
                        partial(_build_probes, rules=rules),
                        f"{_EXCERPT_SCHEMA}, place int",
                    )
                )
                probed_docs = _join_documents(
                    materialize_for_probing(
                        _find_probed_overlaps(candidates, probes, rules)
                    ),
                    with_repeats,
                )
                sources = _deduplicate_offers(
                    probed_docs, rules, materialize_for_comparison
                )
            shingle_spans = _find_near_repeats(sources, probes, rules, text_bytes)
        span_schema = "doc_id long, start int, end int, source_id long"
        near_duplicate_spans = map_batches(
            _join_documents(shingle_spans, docs),
            partial(_to_code_point_spans, rules=rules),
            span_schema,
        )
        return materialize(
            merge_spans(
                confirmed_spans.union(near_duplicate_spans),
                F.min("source_id").alias("source_id"),
            )
        )


def remove_repeated_passages(
    docs: DataFrame, rules: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove the spans found by ``find_repeated_passages`` and record them in ``removed_passages``.

    Each passage is kept in the earliest document that contains it, and null text stays null. Other columns
    are preserved, except that an existing ``removed_passages`` column is overwritten.
    """
    docs = deduplicate_by_id(docs)
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end", "source_id")))
    spans_by_doc = materialize_lookup(
        find_repeated_passages(docs, rules)
        .groupBy("doc_id")
        .agg(sorted_spans.alias("spans"))
    )
    joined = docs.select("doc_id", F.struct("*").alias("doc")).join(
        spans_by_doc, "doc_id", "left"
    )
    doc = F.col("doc").withField(
        "text", replace_spans(F.col("doc.text"), F.col("spans"), "")
    )
    return joined.select(
        doc.withField("removed_passages", F.coalesce("spans", F.array())).alias("doc")
    ).select("doc.*")
