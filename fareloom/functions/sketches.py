"""Approximate distinct counts in bounded memory using HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers give a standard error of 0.8% in at most 16 KiB. Small sets use far less memory.
REGISTER_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a sketch. Values are hashed first so that empty strings are counted."""
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), REGISTER_BITS)


def distinct_estimate(sketch: Column) -> Column:
    """Estimate the number of distinct values in a sketch.

    The estimate of an unmerged sketch depends on insertion order. Merging the sketch with
    itself makes the estimate depend only on the set of values.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
