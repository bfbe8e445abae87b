"""A skew-aware join that compares each excerpt with all earlier excerpts that share its key."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.llm.alignment import Excerpts, find_candidate_passages, find_similar_spans
from fareloom.llm.arrays import (
    lengths_to_offsets,
    coverage_mask,
    from_binary,
    from_list_array,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from fareloom.llm.batches import map_batches
from fareloom.operators.grouping import ROWS_PER_STRIPE, repartition_without_coalescing
from fareloom.sources.scratch import materialize_lookup

# Up to this many pairs per cell, comparing all of them is cheaper than pruning first. Does not affect results.
_SMALL_PAIR_COUNT = 64

# Number of pairs compared at a time, which limits the size of intermediate arrays.
_PAIRS_PER_CHUNK = 2048


def _compare_cells(batch: pa.RecordBatch, likeness: tuple[int, float, int]) -> list:
    """Find the probe spans similar to an earlier source in each cell. A cell's sources must precede its probes."""
    members, cell_offsets = from_list_array(batch["members"])
    ids, positions, origins = (
        members.field(name).to_numpy() for name in ("doc_id", "place", "origin")
    )
    excerpts = Excerpts(*from_binary(members.field("shingles"), np.uint64), origins)
    cells = offsets_to_row_indices(cell_offsets)
    source_counts = row_sums(positions < 0, cell_offsets)
    is_large = (
        source_counts * (np.diff(cell_offsets) - source_counts) > _SMALL_PAIR_COUNT
    )

    def compare_pairs(probes: np.ndarray, sources: np.ndarray) -> np.ndarray:
        pairs = np.unique((probes << 32 | sources)[ids[sources] < ids[probes]])
        matches = [np.empty((4, 0), np.int64)]
        for start in range(0, len(pairs), _PAIRS_PER_CHUNK):
            probes, sources = np.divmod(
                pairs[start : start + _PAIRS_PER_CHUNK], 1 << 32
            )
            rows, first, last = find_similar_spans(
                excerpts.take(probes), excerpts.take(sources), *likeness
            )
            matches.append([probes[rows], sources[rows], first, last])
        return np.concatenate(matches, axis=1)

    probes = np.flatnonzero((positions >= 0) & ~is_large[cells])
    counts = source_counts[cells[probes]]
    pairs, searches = [
        (np.repeat(probes, counts), concat_ranges(cell_offsets[cells[probes]], counts))
    ], []
    for cell in np.flatnonzero(is_large):
        sources, probes = np.split(
            np.arange(cell_offsets[cell], cell_offsets[cell + 1]), [source_counts[cell]]
        )
        probe_excerpts = excerpts.take(probes)
        offset = excerpts.bounds[probes[0]]
        first, last, is_candidate = find_candidate_passages(
            probe_excerpts, excerpts.take(sources), *likeness
        )
        passage_probes = probes[offsets_to_row_indices(probe_excerpts.bounds)[first]]
        is_candidate &= ids[sources] < ids[passage_probes, None]
        # Try each passage's earliest candidate source first, and the rest only if it is not fully covered.
        has_candidate = is_candidate.any(axis=1)
        pairs.append(
            (
                passage_probes[has_candidate],
                sources[is_candidate[has_candidate].argmax(axis=1)],
            )
        )
        searches.append(
            (passage_probes, sources, is_candidate, offset + first, offset + last)
        )
    matches = compare_pairs(*np.concatenate(pairs, axis=1))
    matched_probes, _, starts, ends = matches
    offsets, pairs = excerpts.bounds[matched_probes], [np.empty((2, 0), np.int64)]
    uncovered_cumsum = lengths_to_offsets(
        ~coverage_mask(len(excerpts.shingles), offsets + starts, offsets + ends + 1)
    )
    for passage_probes, sources, is_candidate, first, last in searches:
        rows, cols = np.nonzero(
            is_candidate
            & (uncovered_cumsum[last + 1] > uncovered_cumsum[first])[:, None]
        )
        pairs.append(
            np.divmod(np.unique(passage_probes[rows] << 32 | sources[cols]), 1 << 32)
        )
    probes, sources, first, last = np.hstack(
        [matches, compare_pairs(*np.concatenate(pairs, axis=1))]
    )
    return [
        batch["key"].take(cells[probes]),
        ids[probes],
        positions[probes],
        first,
        last,
        ids[sources],
    ]


def find_skewed_keys(probes: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the keys too large for one cell, with stripe counts for probes (``down``) and sources (``across``)."""
    keys = probes.select("key", F.lit(True).alias("is_probe")).union(
        sources.select("key", F.lit(False))
    )
    stripe_counts = keys.groupBy("key").agg(
        F.ceil(F.count_if("is_probe") / ROWS_PER_STRIPE).alias("down"),
        F.ceil(F.count_if(~F.col("is_probe")) / ROWS_PER_STRIPE).alias("across"),
    )
    return materialize_lookup(stripe_counts.filter(F.greatest("down", "across") > 1))


def join_similar_spans(
    probes: DataFrame,
    sources: DataFrame,
    width: int,
    similarity: float,
    slack: int,
    skewed_keys: DataFrame | None = None,
) -> DataFrame:
    """Return the ``first`` and ``last`` shingle of each probe span similar to a source, with its ``source_id``.

    Both inputs have ``key``, ``doc_id``, ``origin`` and ``shingles`` columns. A probe is identified by its ``key``,
    ``doc_id`` and non-negative ``place``, and is compared with every source that has the same key and a smaller id.
    Both sides of a skewed key are hash-partitioned into stripes, and each pair of stripes forms one grid cell.

    The inputs are read twice unless ``skewed_keys`` supplies the result of ``find_skewed_keys``, or a superset of it.
    """
    columns = ["key", "doc_id", "origin", "shingles"]
    rows = probes.select(*columns, "place").union(sources.select(*columns, F.lit(-1)))
    is_probe = F.col("place") >= 0
    rows = rows.join(
        find_skewed_keys(probes, sources) if skewed_keys is None else skewed_keys,
        "key",
        "left",
    )
    for axis, is_partitioned in (("down", is_probe), ("across", ~is_probe)):
        count = F.greatest(axis, F.lit(1))
        stripe = F.array(F.pmod(F.xxhash64(*columns, "place"), count))
        rows = rows.withColumn(
            axis,
            F.explode(
                F.when(is_partitioned, stripe).otherwise(
                    F.sequence(F.lit(0), count - 1)
                )
            ),
        )
    cell_keys = ["key", "down", "across"]
    members = F.sort_array(
        F.collect_list(F.struct(is_probe, "doc_id", "place", "origin", "shingles"))
    )
    cells = (
        repartition_without_coalescing(rows, *cell_keys)
        .groupBy(*cell_keys)
        .agg(members.alias("members"))
        .filter("members[0].place < 0")
    )
    schema = "key long, doc_id long, place int, first int, last int, source_id long"
    matches = map_batches(
        cells, partial(_compare_cells, likeness=(width, similarity, slack)), schema
    )
    return matches.groupBy("key", "doc_id", "place", "first", "last").agg(
        F.min("source_id").alias("source_id")
    )
