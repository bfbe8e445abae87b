"""Find the first occurrence of each repeated key in high-cardinality data where most keys are unique.

Records are packed into shuffle blocks (``parcels``) and hash-partitioned by key into buckets, each of which must
fit in one task. To avoid skew, a batch sends only the first record of a hot key, the leader, to that key's bucket.
The remaining records, its followers, are spread across buckets and get their result from the leader later.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from fareloom.llm.arrays import (
    from_binary,
    mix64,
    offsets_to_row_indices,
    run_offsets,
    to_binary,
    pack_shuffle_blocks,
)
from fareloom.llm.batches import map_batches
from fareloom.sources.scratch import Materializer, materialize

# A key is hot if its count in one batch reaches the average records per shuffle block, clamped to these bounds.
_HOT_KEY_THRESHOLDS = 4, 64

_RARE, _LEADER, _FOLLOWER = range(3)

_Fields = Mapping[str, type]
_Records = dict[str, np.ndarray]

_SPAN_FIELDS = {
    "key": np.int64,
    "doc_id": np.int64,
    "start": np.int32,
    "end": np.int32,
    "lead": np.int32,
    "role": np.int8,
}
_SALTED_SPAN_FIELDS = _SPAN_FIELDS | {"salt": np.uint16}
_SOURCED_SPAN_FIELDS = _SPAN_FIELDS | {"source_id": np.int64, "source_anchor": np.int32}
_MERGED_SPAN_FIELDS = {
    "doc_id": np.int64,
    "start": np.int32,
    "end": np.int32,
    "source_id": np.int64,
}
_POSITION_FIELDS = {
    "key": np.int64,
    "doc_id": np.int64,
    "place": np.int32,
    "role": np.int8,
    "gap": np.int32,
}
_MARK_FIELDS = {"doc_id": np.int64, "mark": np.int32, "gap": np.int32}


def _block_schema(fields: _Fields) -> str:
    return "bucket long, " + ", ".join(f"{name} binary" for name in fields)


def _pack_records(
    records: _Records, fields: _Fields, partition_keys: np.ndarray, num_buckets: int
) -> pa.Table:
    values = (records[name].astype(dtype, copy=False) for name, dtype in fields.items())
    return pa.table(
        pack_shuffle_blocks(mix64(partition_keys), num_buckets, *values),
        ["bucket", *fields],
    )


def _unpack_records(parcels: pa.Table, fields: _Fields) -> _Records:
    return {
        name: from_binary(parcels[name], dtype)[0] for name, dtype in fields.items()
    }


def _take(records: _Records, rows: np.ndarray) -> _Records:
    return {name: values[rows] for name, values in records.items()}


def _dictionary_codes(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy()


def _sort_by_key(
    rows: np.ndarray, keys: np.ndarray, *order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices sorted by key, then ``order``, and for each the index of the first row with its key."""
    rows = rows[np.lexsort([values[rows] for values in (*reversed(order), keys)])]
    group_offsets = run_offsets(keys[rows])
    return rows, rows[group_offsets[offsets_to_row_indices(group_offsets)]]


def _shuffle_to_buckets(
    docs: DataFrame,
    extract_records: Callable[[pa.RecordBatch], tuple],
    fields: _Fields,
    link_to_leader: Callable,
    num_buckets: int,
) -> GroupedData:
    """Pack records into shuffle blocks grouped by bucket.

    The last two ``fields`` hold a record's role and its link to its leader, computed by ``link_to_leader``.
    """

    def partition_batch(batch: pa.RecordBatch) -> list:
        keys, rows, positions, *extra_columns = extract_records(batch)
        doc_ids = batch["doc_id"].to_numpy()[rows]
        codes = _dictionary_codes(keys)
        is_hot = np.bincount(codes) >= np.clip(
            len(keys) / num_buckets, *_HOT_KEY_THRESHOLDS
        )
        hot, leaders = _sort_by_key(
            np.flatnonzero(is_hot[codes]), codes, doc_ids, positions
        )
        roles = np.full(len(keys), _RARE, np.int8)
        links = np.zeros(len(keys), np.int32)
        roles[hot], links[hot] = np.where(
            hot == leaders, _LEADER, _FOLLOWER
        ), link_to_leader(doc_ids, positions, hot, leaders)
        records = dict(
            zip(fields, (keys, doc_ids, positions, *extra_columns, roles, links))
        )
        return _pack_records(
            records, fields, np.where(roles == _FOLLOWER, doc_ids, keys), num_buckets
        ).columns

    return map_batches(docs, partition_batch, _block_schema(fields)).groupBy("bucket")


def _compute_salts(
    doc_ids: np.ndarray, places: np.ndarray, hot: np.ndarray, leaders: np.ndarray
) -> np.ndarray:
    """Compute a salt shared by each leader and its followers, so the salted key maps them to the same bucket."""
    return mix64(doc_ids[leaders]).astype(np.uint16)


def _assign_bucket_sources(parcels: pa.Table, num_buckets: int) -> pa.Table:
    """Set each repeated span's source to its key's first occurrence in this bucket, and return shuffle blocks."""
    spans = _unpack_records(parcels, _SALTED_SPAN_FIELDS)
    codes = _dictionary_codes(spans["key"])
    repeated_rows = np.flatnonzero(
        (np.bincount(codes) > 1)[codes] | (spans["role"] != _RARE)
    )
    repeated_rows, first_rows = _sort_by_key(
        repeated_rows, codes, spans["doc_id"], spans["start"]
    )
    anchors = spans["start"][first_rows] + spans["lead"][first_rows]
    spans = _take(spans, repeated_rows) | {
        "source_id": spans["doc_id"][first_rows],
        "source_anchor": anchors,
    }
    partition_keys = np.where(
        spans["role"] == _RARE, spans["doc_id"], spans["key"] ^ spans["salt"]
    )
    return _pack_records(spans, _SOURCED_SPAN_FIELDS, partition_keys, num_buckets)


def _shuffle_repeated_spans(
    docs: DataFrame, extract_spans: Callable[[pa.RecordBatch], tuple], num_buckets: int
) -> GroupedData:
    """Group blocks of repeated spans by bucket, co-locating rare spans by document and followers with their leader."""
    bucketed = _shuffle_to_buckets(
        docs, extract_spans, _SALTED_SPAN_FIELDS, _compute_salts, num_buckets
    )
    return bucketed.applyInArrow(
        lambda blocks: _assign_bucket_sources(blocks, num_buckets),
        _block_schema(_SOURCED_SPAN_FIELDS),
    ).groupBy("bucket")


def _resolve_follower_sources(parcels: pa.Table) -> _Records:
    """Unpack the spans and propagate each leader's source to its followers."""
    spans = _unpack_records(parcels, _SOURCED_SPAN_FIELDS)
    roles = spans.pop("role")
    hot, leaders = _sort_by_key(np.flatnonzero(roles != _RARE), spans["key"], roles)
    source_rows = np.arange(len(roles))
    source_rows[hot] = leaders
    return spans | {
        name: spans[name][source_rows] for name in ("source_id", "source_anchor")
    }


def find_repeated_spans(
    docs: DataFrame,
    extract_spans: Callable[[pa.RecordBatch], tuple],
    num_buckets: int,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Return spans with a repeated key, each with the ``source_id`` and ``source_anchor`` of the first occurrence.

    ``extract_spans`` returns five arrays per batch: the ``key``, row index, ``start``, ``end`` and ``lead``
    of each span. A span's anchor, the position its key represents, is ``start + lead``.

    The result is readable only while the tables written by ``materializer`` exist.
    """
    schema = "key long, doc_id long, start int, end int, lead int, source_id long, source_anchor int"
    return materializer(
        _shuffle_repeated_spans(docs, extract_spans, num_buckets).applyInArrow(
            lambda blocks: pa.table(_resolve_follower_sources(blocks)), schema
        )
    )


def _merge_span_records(spans: _Records) -> _Records:
    """Merge overlapping or adjacent spans within each document, keeping the minimum ``source_id``."""
    doc_prefixes = _dictionary_codes(spans["doc_id"]).astype(np.int64) << 32
    start_keys = doc_prefixes | spans["start"]
    end_keys = doc_prefixes | spans["end"]
    order = np.argsort(start_keys)
    running_max_end = np.maximum.accumulate(end_keys[order])
    runs = run_offsets(np.cumsum(start_keys[order] > np.roll(running_max_end, 1)))
    ends = running_max_end[runs[1:] - 1].astype(np.int32)
    source_ids = np.minimum.reduceat(spans["source_id"][order], runs[:-1])
    return _take(spans, order[runs[:-1]]) | {"end": ends, "source_id": source_ids}


def find_merged_repeated_spans(
    docs: DataFrame, extract_spans: Callable[[pa.RecordBatch], tuple], num_buckets: int
) -> DataFrame:
    """Find and merge spans whose key occurs in an earlier document, keeping the minimum ``source_id``.

    See ``find_repeated_spans`` for ``extract_spans``. Overlapping or adjacent spans are merged before being
    expanded into rows, so a duplicated text produces one row regardless of its length.
    """

    def merge_and_partition_by_doc(parcels: pa.Table) -> pa.Table:
        spans = _resolve_follower_sources(parcels)
        duplicates = _merge_span_records(
            _take(
                {name: spans[name] for name in _MERGED_SPAN_FIELDS},
                spans["source_id"] < spans["doc_id"],
            )
        )
        return _pack_records(
            duplicates, _MERGED_SPAN_FIELDS, duplicates["doc_id"], num_buckets
        )

    doc_buckets = (
        _shuffle_repeated_spans(docs, extract_spans, num_buckets)
        .applyInArrow(merge_and_partition_by_doc, _block_schema(_MERGED_SPAN_FIELDS))
        .groupBy("bucket")
    )
    schema = "doc_id long, start int, end int, source_id long"
    return doc_buckets.applyInArrow(
        lambda blocks: pa.table(
            _merge_span_records(_unpack_records(blocks, _MERGED_SPAN_FIELDS))
        ),
        schema,
    )


def _gaps_from_leader(
    doc_ids: np.ndarray, places: np.ndarray, hot: np.ndarray, leaders: np.ndarray
) -> np.ndarray:
    """Return each position's offset from its leader, or zero if the leader is in an earlier document."""
    return np.where(doc_ids[hot] == doc_ids[leaders], places[hot] - places[leaders], 0)


def _mark_repeated_positions(parcels: pa.Table, num_buckets: int) -> pa.Table:
    """Mark repeated positions and pack them into shuffle blocks partitioned by document.

    A mark with a nonzero gap must still be resolved against its leader; all others are final.
    """
    keys, doc_ids, positions, roles, gaps = _unpack_records(
        parcels, _POSITION_FIELDS
    ).values()
    codes = _dictionary_codes(keys)
    counts = np.bincount(codes)
    min_doc_ids = np.full(len(counts), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    in_earlier_doc = (min_doc_ids[codes] < doc_ids) | (roles == _FOLLOWER) & (gaps == 0)
    repeated_rows = np.flatnonzero((counts > 1)[codes] | (roles != _RARE))
    marks = _take(
        {"doc_id": doc_ids, "mark": positions * 2 + in_earlier_doc, "gap": gaps},
        repeated_rows,
    )
    return _pack_records(marks, _MARK_FIELDS, marks["doc_id"], num_buckets)


def _collect_repeats_by_document(parcels: pa.Table) -> pa.Table:
    doc_ids, marks, gaps = _unpack_records(parcels, _MARK_FIELDS).values()
    doc_ids = pa.array(doc_ids).dictionary_encode()
    unresolved_rows = np.flatnonzero(gaps)
    marks = doc_ids.indices.to_numpy().astype(np.int64) << 32 | marks
    followers = marks[unresolved_rows]
    leaders = (marks[unresolved_rows] & ~1) - 2 * gaps[unresolved_rows]
    marks.sort()
    marks[np.searchsorted(marks, followers)] |= (
        marks[np.searchsorted(marks, leaders)] & 1
    )
    repeats = to_binary(marks.astype(np.int32), run_offsets(marks >> 32))
    return pa.table(
        {"doc_id": doc_ids.dictionary, "repeats": repeats.cast(pa.binary())}
    )


def find_repeated_positions(
    docs: DataFrame,
    extract_positions: Callable[[pa.RecordBatch], tuple],
    num_buckets: int,
) -> DataFrame:
    """Return the positions of repeated keys in each document as a binary ``repeats`` column.

    Each entry is ``2 * position``, plus 1 if the key occurs in an earlier document. Entries are packed in
    ascending order as 32-bit integers; positions are never expanded into individual rows.

    ``extract_positions`` returns three arrays per batch: the ``key``, row index and position (``place``).
    Positions must be unique within a document.
    """
    bucketed = _shuffle_to_buckets(
        docs, extract_positions, _POSITION_FIELDS, _gaps_from_leader, num_buckets
    )
    marks_df = bucketed.applyInArrow(
        lambda blocks: _mark_repeated_positions(blocks, num_buckets),
        _block_schema(_MARK_FIELDS),
    )
    return marks_df.groupBy("bucket").applyInArrow(
        _collect_repeats_by_document, "doc_id long, repeats binary"
    )
