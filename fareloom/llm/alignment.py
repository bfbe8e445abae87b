"""Vectorized pairwise alignment of text excerpts by shingle matching."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fareloom.llm.arrays import (
    lengths_to_offsets,
    find_in_sorted,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)


class Excerpts(NamedTuple):
    """A batch of shingle sequences. ``origins`` holds their start positions in coordinates that align each pair."""

    shingles: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray

    def places(self) -> np.ndarray:
        """Pack each shingle's excerpt index (upper 32 bits) and aligned position (lower 32 bits) into an integer."""
        return concat_ranges(
            (np.arange(len(self.origins)) << 32) + (1 << 30) + self.origins,
            np.diff(self.bounds),
        )

    def take(self, indices: np.ndarray) -> "Excerpts":
        """Return the excerpts at ``indices``, in the given order."""
        lengths = self.bounds[indices + 1] - self.bounds[indices]
        return Excerpts(
            self.shingles[concat_ranges(self.bounds[indices], lengths)],
            lengths_to_offsets(lengths),
            self.origins[indices],
        )


def _match_shingles(
    left: Excerpts, right: Excerpts, max_shift: int
) -> tuple[np.ndarray, np.ndarray]:
    """Match equal shingles one-to-one within each pair and return their left and right indices.

    Prefer a match at the same aligned position, falling back to the nearest within ``max_shift``.
    """
    left_positions = left.places()
    right_positions = right.places()
    starts = np.maximum(left.origins, right.origins)
    ends = np.minimum(
        left.origins + np.diff(left.bounds), right.origins + np.diff(right.bounds)
    )
    overlap_lengths = np.maximum(ends - starts, 0)
    left_idx, right_idx = (
        concat_ranges(side.bounds[:-1] + starts - side.origins, overlap_lengths)
        for side in (left, right)
    )
    is_equal = left.shingles[left_idx] == right.shingles[right_idx]
    matches = np.full(len(left_positions), -1)
    is_unmatched = np.ones(len(right_positions), bool)
    matches[left_idx[is_equal]], is_unmatched[right_idx[is_equal]] = (
        right_idx[is_equal],
        False,
    )

    left_idx = np.flatnonzero(matches < 0)
    right_idx = np.flatnonzero(is_unmatched)
    if len(left_idx) and len(right_idx):
        positions = np.append(left_positions[left_idx], right_positions[right_idx])
        hashes = np.append(left.shingles[left_idx], right.shingles[right_idx]) ^ mix64(
            positions >> 32
        )
        keys = (
            pa.array(hashes).dictionary_encode().indices.to_numpy().astype(np.int64)
            << 32
            | positions & 0xFFFFFFFF
        )
        left_keys = keys[: len(left_idx)]
        order = np.argsort(keys[len(left_idx) :])
        right_keys = keys[len(left_idx) :][order]
        right_idx = right_idx[order]
        upper = np.minimum(np.searchsorted(right_keys, left_keys), len(right_idx) - 1)
        lower = np.maximum(upper - 1, 0)
        nearest = np.where(
            abs(right_keys[lower] - left_keys) < abs(right_keys[upper] - left_keys),
            lower,
            upper,
        )
        distances = abs(right_keys[nearest] - left_keys)
        candidates = np.flatnonzero(distances <= max_shift)
        candidates = candidates[
            np.argsort(nearest[candidates] << 32 | distances[candidates], kind="stable")
        ]
        candidates = candidates[run_offsets(nearest[candidates])[:-1]]
        matches[left_idx[candidates]] = right_idx[nearest[candidates]]
    left_idx = np.flatnonzero(matches >= 0)
    return left_idx, matches[left_idx]


def find_candidate_passages(
    left: Excerpts, right: Excerpts, window_size: int, threshold: float, max_shift: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find candidate passages by comparing every left excerpt with every right excerpt.

    Return each passage's first and last shingle indices, and a mask with one flag per right excerpt.
    A flag is false only if ``find_similar_spans`` would reject the passage even in the best case, where
    every shared shingle is matched and the endpoints are as close as possible in the right excerpt.
    """
    unique_shingles, codes = np.unique(left.shingles, return_inverse=True)
    right_idx, rows = find_in_sorted(unique_shingles, right.shingles)
    cells = (rows, offsets_to_row_indices(right.bounds)[right_idx])
    shape = (len(unique_shingles), len(right.origins))
    min_right_idx = np.full(shape, len(right.shingles), np.int32)
    max_right_idx = np.full(shape, -1, np.int32)
    np.minimum.at(min_right_idx, cells, right_idx.astype(np.int32))
    np.maximum.at(max_right_idx, cells, right_idx.astype(np.int32))
    is_present = (max_right_idx >= 0)[codes]
    prefix_sums = np.cumsum(is_present, axis=0, dtype=np.int32)
    remaining_lengths = left.bounds[
        offsets_to_row_indices(left.bounds) + 1
    ] - np.arange(len(codes))
    first = np.flatnonzero(remaining_lengths >= window_size)
    max_shared = (
        prefix_sums[first + window_size - 2] - prefix_sums[first] + 2
    ) * is_present[first]
    rows, right_rows = np.nonzero(max_shared >= threshold * window_size)
    first = first[rows]
    max_shared = max_shared[rows, right_rows]
    candidates = []
    for length in range(window_size, window_size + max_shift + 1):
        is_feasible = (remaining_lengths[first] >= length) & (
            max_shared >= threshold * length
        )
        first = first[is_feasible]
        max_shared = max_shared[is_feasible]
        right_rows = right_rows[is_feasible]
        last = first + length - 1
        min_right_length = (
            min_right_idx[codes[last], right_rows]
            - max_right_idx[codes[first], right_rows]
            + 1
        )
        is_candidate = is_present[last, right_rows] & (
            max_shared
            >= threshold * (length + np.maximum(min_right_length - max_shared, 0))
        )
        candidates.append(
            (first[is_candidate], last[is_candidate], right_rows[is_candidate])
        )
        if not len(first):
            break
    first, last, right_rows = map(np.concatenate, zip(*candidates))
    passage_offsets = run_offsets(first, last)
    candidate_mask = np.zeros((len(passage_offsets) - 1, shape[1]), bool)
    candidate_mask[offsets_to_row_indices(passage_offsets), right_rows] = True
    return first[passage_offsets[:-1]], last[passage_offsets[:-1]], candidate_mask


def find_similar_spans(
    left: Excerpts, right: Excerpts, window_size: int, threshold: float, max_shift: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find spans of each left excerpt that are similar to part of the paired right excerpt.

    Return each span's pair index and its first and last shingle positions within the left excerpt.

    Pairs are compared independently, so shingles elsewhere in either text cannot consume a match. A passage
    extends from one match to the first match that makes it at least ``window_size`` shingles long. It is
    accepted if its matches are in order on both sides and its Jaccard similarity is at least ``threshold``.
    Overlapping passages are merged into one span.
    """
    left_idx, right_idx = _match_shingles(left, right, max_shift)
    pair_ids = offsets_to_row_indices(left.bounds)[left_idx]
    left_idx = pair_ids << 32 | left_idx - left.bounds[pair_ids]
    run_ids = np.cumsum(
        np.append(0, (np.diff(right_idx) <= 0) | (np.diff(pair_ids) != 0))
    )
    last = np.searchsorted(left_idx, left_idx + window_size - 1)
    first = np.flatnonzero(last < len(left_idx))
    last = last[first]
    intersection_size = last - first + 1
    union_size = (
        left_idx[last]
        - left_idx[first]
        + right_idx[last]
        - right_idx[first]
        + 2
        - intersection_size
    )
    is_similar = (run_ids[first] == run_ids[last]) & (
        intersection_size >= threshold * union_size
    )

    starts = left_idx[first[is_similar]]
    ends = left_idx[last[is_similar]]
    span_offsets = run_offsets(np.cumsum(starts > np.roll(ends, 1)))
    starts = starts[span_offsets[:-1]]
    ends = ends[span_offsets[1:] - 1]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF
