"""Helpers for ragged arrays within a task, stored as flat ``values`` and row ``offsets``."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets: zero followed by the cumulative sums."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row, returning zero for empty rows. Unsigned sums wrap on overflow."""
    prefix_sums = np.insert(np.cumsum(values), 0, 0)
    return prefix_sums[offsets[1:]] - prefix_sums[offsets[:-1]]


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive runs in which every column is constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def coverage_mask(
    size: int, starts: np.ndarray, ends: np.ndarray, min_depth: int = 1
) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by at least ``min_depth`` half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas)[:size] >= min_depth


def find_in_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``targets`` found in ``sorted_values``, and the positions where they occur."""
    positions = np.searchsorted(sorted_values, targets)
    in_bounds_idx = np.flatnonzero(positions < len(sorted_values))
    matched_idx = in_bounds_idx[
        sorted_values[positions[in_bounds_idx]] == targets[in_bounds_idx]
    ]
    return matched_idx, positions[matched_idx]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_list_array(
    list_offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow array with one list of structs per row."""
    return to_list_array(
        pa.StructArray.from_arrays(list(fields.values()), list(fields)), list_offsets
    )


def from_list_array(list_array: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array. Null lists become empty rows."""
    return list_array.flatten(), lengths_to_offsets(
        list_array.value_lengths().fill_null(0).to_numpy()
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row as raw bytes so Spark can transfer it without processing individual values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(
    rows: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string array into flat values and offsets. Nulls become empty rows."""
    rows = rows.cast(pa.large_binary()).fill_null(b"")
    if isinstance(rows, pa.ChunkedArray):
        rows = rows.combine_chunks()
    _, offsets_buffer, data_buffer = rows.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64)[
        rows.offset : rows.offset + len(rows) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def pack_shuffle_blocks(
    partition_keys: np.ndarray, num_buckets: int, *fields: np.ndarray
) -> list:
    """Bucket records by key for a shuffle, returning a bucket ID column and one binary column per field."""
    bucket_ids = (partition_keys % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(bucket_ids[order])
    return [
        bucket_ids[order[offsets[:-1]]].astype(np.int64),
        *(to_binary(field[order], offsets).cast(pa.binary()) for field in fields),
    ]
