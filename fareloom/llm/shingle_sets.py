"""Per-document word shingle sets, filtered to shingles shared with another document and sorted rarest first.

Most shingles occur once, and counting them is the largest shuffle of a similarity join. They are therefore
shuffled in packed blocks, at about nine bytes each, and the texts themselves are never shuffled.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.llm.arrays import (
    find_in_sorted,
    from_binary,
    mix64,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    to_list_array,
    pack_shuffle_blocks,
    to_struct_list_array,
)
from fareloom.llm.batches import eager_shuffle_cleanup, map_batches
from fareloom.llm.words import Words
from fareloom.sources.scratch import materialize

# A token packs a shingle's hash into its low bits and the log2 of its document frequency into its high bits.
HASH_BITS = 57

_SHINGLES_PER_BUCKET = 1_000_000
_BLOCK_SCHEMA = "bucket long, doc_ids binary, values binary"

# A shingle is a hot key if it occurs in at least this many documents of one batch. Only the most
# frequent hot keys get skew handling; the rest are counted like any other shingle.
_HOT_SHINGLE_THRESHOLD = 4
_MAX_HOT_SHINGLES = 1 << 18


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = Words.of(pc.ascii_lower(texts)).shingles(width)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    unique_indices = run_offsets(hashes, offsets_to_row_indices(offsets))[:-1]
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)


def _summarize_batches(docs: DataFrame, width: int) -> DataFrame:
    """Return one row per batch with each set's size and 128-bit digest, and the hot shingles with their counts."""

    def summarize(batch: pa.RecordBatch) -> list:
        hashes, offsets = _distinct_shingles(batch["text"], width)
        high, low = (
            row_sums(values, offsets).view(np.int64)
            for values in (hashes, mix64(hashes))
        )
        shingles, counts = np.unique(hashes.view(np.int64), return_counts=True)
        hot_indices = np.flatnonzero(counts >= _HOT_SHINGLE_THRESHOLD)
        return [
            to_struct_list_array(
                np.array([0, len(batch)]),
                doc_id=batch["doc_id"],
                size=np.diff(offsets),
                high=high,
                low=low,
            ),
            to_struct_list_array(
                np.array([0, len(hot_indices)]),
                shingle=shingles[hot_indices],
                documents=counts[hot_indices],
            ),
        ]

    schema = (
        "sets array<struct<doc_id: long, size: long, high: long, low: long>>,"
        "hot array<struct<shingle: long, documents: long>>"
    )
    return materialize(map_batches(docs, summarize, schema))


def _unpack_blocks(blocks: pa.Table) -> list[np.ndarray]:
    return [
        from_binary(blocks[column], np.int64)[0] for column in ("doc_ids", "values")
    ]


def _find_shared_tokens(
    docs: DataFrame, width: int, num_buckets: int, hot_table: pa.Table
) -> DataFrame:
    """Hash-partition shingles into buckets, count them per bucket, and regroup the shared ones by document.

    Hot shingles have precomputed counts, so they are partitioned by document id to avoid skew.
    """
    hot_shingles = hot_table["shingle"].to_numpy()
    hot_counts = hot_table["documents"].to_numpy()

    def partition_shingles(batch: pa.RecordBatch) -> list:
        hashes, offsets = _distinct_shingles(batch["text"], width)
        doc_ids = batch["doc_id"].to_numpy()[offsets_to_row_indices(offsets)]
        partition_keys = hashes.copy()
        hot_matches, _ = find_in_sorted(hot_shingles, hashes.view(np.int64))
        partition_keys[hot_matches] = mix64(doc_ids[hot_matches])
        return pack_shuffle_blocks(partition_keys, num_buckets, doc_ids, hashes)

    def count_shingles(blocks: pa.Table) -> pa.Table:
        doc_ids, hashes = _unpack_blocks(blocks)
        shingles, inverse, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        hot_matches, lookup_indices = find_in_sorted(hot_shingles, shingles)
        counts[hot_matches] = hot_counts[lookup_indices]
        tokens = (
            np.log2(counts).astype(np.int64) << HASH_BITS
            | shingles & (1 << HASH_BITS) - 1
        )
        shared = np.flatnonzero((counts > 1)[inverse])
        return pa.table(
            pack_shuffle_blocks(
                mix64(doc_ids[shared]),
                num_buckets,
                doc_ids[shared],
                tokens[inverse[shared]],
            ),
            schema=blocks.schema,
        )

    def group_tokens_by_doc(blocks: pa.Table) -> pa.Table:
        doc_ids, tokens = _unpack_blocks(blocks)
        order = np.lexsort([tokens, doc_ids])
        doc_offsets = run_offsets(doc_ids[order])
        return pa.table(
            {
                "doc_id": doc_ids[order[doc_offsets[:-1]]],
                "tokens": to_list_array(tokens[order], doc_offsets),
            }
        )

    with eager_shuffle_cleanup(docs.sparkSession):
        token_blocks = materialize(
            map_batches(docs, partition_shingles, _BLOCK_SCHEMA)
            .groupBy("bucket")
            .applyInArrow(count_shingles, _BLOCK_SCHEMA)
        )
    return token_blocks.groupBy("bucket").applyInArrow(
        group_tokens_by_doc, "doc_id long, tokens array<long>"
    )


def build_shingle_sets(docs: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Build shingle sets from ASCII-lowercased text and return two DataFrames. Document ids must be unique.

    The first has every ``doc_id`` with the ``size`` of its set and a digest in ``high`` and ``low``. The
    second has the documents that share at least one shingle, with their shared shingles as sorted ``tokens``.
    """
    summaries = _summarize_batches(docs, width)
    sizes = summaries.select(F.inline("sets"))
    hot_counts = (
        summaries.select(F.inline("hot"))
        .groupBy("shingle")
        .agg(F.sum("documents").alias("documents"))
    )
    hot_table = (
        hot_counts.orderBy(F.desc("documents"), "shingle")
        .limit(_MAX_HOT_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    total_shingles = sizes.agg(F.sum("size")).first()[0] or 0
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sizes, _find_shared_tokens(
        docs,
        width,
        max(num_partitions, math.ceil(total_shingles / _SHINGLES_PER_BUCKET)),
        hot_table,
    )
