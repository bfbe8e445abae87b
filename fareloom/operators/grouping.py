"""Per-key operations that handle data skew.

A window partitioned by a hot key sends all its rows through one task. These operations produce
identical results using partial aggregation, salting or range partitioning.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fareloom.functions.expressions import alias_columns
from fareloom.sources.scratch import materialize

# Maximum number of tasks that one key's rows are distributed across.
NUM_SALT_BUCKETS = 1024

# Approximate number of rows per key that a task in a salted join receives from each side.
ROWS_PER_STRIPE = 256


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_fn,
    order: Column,
    totals: Mapping[str, Column],
) -> DataFrame:
    non_key_struct = F.struct(*(name for name in rows.columns if name not in keys))
    deduplicated = rows.groupBy(*keys).agg(
        agg_fn(non_key_struct, order).alias("_row"), *alias_columns(totals)
    )
    return deduplicated.select(*keys, "_row.*", *totals).select(*rows.columns, *totals)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Column, **totals: Column
) -> DataFrame:
    """Return the row with the minimum ``order`` per key, plus any aggregates over all the key's rows."""
    return _deduplicate_by_key(rows, keys, F.min_by, order, totals)


def last_per_key(rows: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Return the row with the maximum ``order`` per key."""
    return _deduplicate_by_key(rows, keys, F.max_by, order, {})


def salt_bucket(salt_by: str | Column) -> Column:
    """Compute a salt that distributes a key's rows across tasks and is deterministic across task retries."""
    return F.pmod(F.hash(salt_by), F.lit(NUM_SALT_BUCKETS))


def with_key_aggregates(
    rows: DataFrame, keys: Sequence[str], totals: Mapping[str, Column], salt_by: Column
) -> DataFrame:
    """Add aggregates over each non-null key to all its rows.

    Rows are salted by a hash of ``salt_by``, and a key's aggregates are replicated only to the salts
    its rows use. Hot keys are joined across many tasks, with no overhead for rare keys.
    """
    salted = rows.withColumn("_salt", salt_bucket(salt_by))
    per_key = salted.groupBy(*keys).agg(
        *alias_columns(totals), F.collect_set("_salt").alias("_salts")
    )
    per_salt = per_key.select(*keys, *totals, F.explode("_salts").alias("_salt"))
    return salted.join(per_salt, [*keys, "_salt"]).select(*rows.columns, *totals)


def with_sparse_key_aggregates(
    rows: DataFrame, keys: Sequence[str], totals: Mapping[str, Column], salt_by: Column
) -> DataFrame:
    """Add aggregates like ``with_key_aggregates``, for inputs that are cheap to rescan and where most keys have few rows.

    Each entry in ``totals`` must be a single aggregate. Rows are counted by key hash and only hot keys
    are salted; all other rows need a single shuffle.
    """
    hashed = rows.dropna(subset=list(keys)).withColumn("_hash", F.xxhash64(*keys))
    hot_keys = materialize(
        hashed.groupBy("_hash")
        .count()
        .filter(F.col("count") > ROWS_PER_STRIPE)
        .select("_hash")
    )
    window_aggs = alias_columns(
        {name: agg.over(Window.partitionBy(*keys)) for name, agg in totals.items()}
    )
    if hot_keys.isEmpty():
        return hashed.select(*rows.columns, *window_aggs)
    non_skewed, skewed = (
        hashed.join(hot_keys, "_hash", how).select(*rows.columns)
        for how in ("left_anti", "left_semi")
    )
    return non_skewed.select("*", *window_aggs).union(
        with_key_aggregates(skewed, keys, totals, salt_by)
    )


def repartition_without_coalescing(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition across all shuffle partitions. The explicit count stops AQE from coalescing small partitions."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def with_duplicate_index(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add a zero-based row index per key, for keys with few distinct rows but any number of duplicates.

    Duplicates are aggregated into counts before the shuffle, then exploded in chunks across many tasks.
    """
    counts = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    offsets = counts.withColumn(
        "_end", F.sum("_copies").over(Window.partitionBy(*keys).orderBy(*rows.columns))
    )
    start, end = F.col("_first"), F.col("_end")
    chunk_starts = F.sequence(end - F.col("_copies"), end - 1, F.lit(ROWS_PER_STRIPE))
    chunks = repartition_without_coalescing(
        offsets.withColumn("_first", F.explode(chunk_starts)), *keys, "_first"
    )
    indices = F.sequence(start, F.least(start + ROWS_PER_STRIPE, end) - 1)
    return chunks.select(*rows.columns, F.explode(indices).alias(name))


def spread_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a salted inner join that distributes each hot key across many tasks. Each side is scanned twice.

    Spark detects join skew by input size, so it misses keys with a small input but a huge output. Here
    each side of a hot key is hashed into salt buckets, and each pair of buckets is joined separately.
    Identical rows share a bucket, so pre-aggregate them into counts if there can be many.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    bucket_counts = tagged_keys.groupBy(*keys).agg(
        F.ceil(F.count_if("_left") / ROWS_PER_STRIPE).alias("_down"),
        F.ceil(F.count_if(~F.col("_left")) / ROWS_PER_STRIPE).alias("_across"),
    )
    hot_keys = materialize(bucket_counts.filter(F.greatest("_down", "_across") > 1))
    join_keys = [*keys, "_down", "_across"]

    def add_salts(rows: DataFrame, own_salt: str, other_salt: str) -> DataFrame:
        with_counts = rows.dropna(subset=list(keys)).join(hot_keys, list(keys), "left")
        salted = with_counts.withColumn(
            own_salt, F.pmod(F.xxhash64(*rows.columns), F.greatest(own_salt, F.lit(1)))
        )
        return repartition_without_coalescing(
            salted.withColumn(
                other_salt,
                F.explode(F.sequence(F.lit(0), F.greatest(other_salt, F.lit(1)) - 1)),
            ),
            *join_keys
        )

    joined = add_salts(left, "_down", "_across").join(
        add_salts(right, "_across", "_down").hint("merge"), join_keys
    )
    return joined.drop("_down", "_across")


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within non-null keys, for skew-resistant ``lag``, ``lead`` and running counts.

    Rows are range-partitioned into blocks of similar size. Windows run within each block, and values
    that cross block boundaries come from a broadcast table with at most one row per block.
    """

    blocks: DataFrame
    keys: tuple[str, ...]

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], order: Column) -> "OrderedRows":
        """Range-partition the rows into blocks and materialize them to keep the sampled boundaries stable.

        Exact duplicates are dropped, after which ``order`` must be unique within a key. Deduplication also
        adds a stage boundary, which stops range sampling from recomputing the upstream stage.
        """
        partitioned = (
            rows.withColumn("_order", order)
            .distinct()
            .repartitionByRange(*keys, "_order")
        )
        return cls(
            materialize(partitioned.withColumn("_block", F.spark_partition_id())),
            tuple(keys),
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with any added columns, excluding the internal helper columns."""
        return self.blocks.drop("_order", "_block")

    def with_previous(self, name: str, value: Column) -> "OrderedRows":
        """Add ``value`` from the previous row of the same key, or null for the first row."""
        return self._with_neighbour(name, value, F.lag, F.max_by)

    def with_next(self, name: str, value: Column) -> "OrderedRows":
        """Add ``value`` from the next row of the same key, or null for the last row."""
        return self._with_neighbour(name, value, F.lead, F.min_by)

    def with_running_count(self, name: str, condition: Column) -> "OrderedRows":
        """Add a per-key running count of rows that match ``condition``, including the current row."""
        preceding_blocks = self._across_blocks().rowsBetween(
            Window.unboundedPreceding, -1
        )
        with_carry = self._carry(
            F.count_if(condition), F.sum("_summary").over(preceding_blocks)
        )
        local_count = F.count_if(condition).over(
            self._inside_block().rowsBetween(Window.unboundedPreceding, 0)
        )
        return replace(
            self,
            blocks=with_carry.withColumn(
                name, local_count + F.coalesce("_carry", F.lit(0))
            ).drop("_carry"),
        )

    def _with_neighbour(
        self, name: str, value: Column, offset_fn, boundary_agg
    ) -> "OrderedRows":
        value_struct = F.struct(value.alias("value"))
        with_carry = self._carry(
            boundary_agg(value_struct, "_order"),
            offset_fn("_summary").over(self._across_blocks()),
        )
        neighbour = F.coalesce(
            offset_fn(value_struct).over(self._inside_block()), "_carry"
        )
        return replace(
            self, blocks=with_carry.withColumn(name, neighbour["value"]).drop("_carry")
        )

    def _carry(self, block_agg: Column, carry_expr: Column) -> DataFrame:
        summaries = self.blocks.groupBy(*self.keys, "_block").agg(
            block_agg.alias("_summary")
        )
        carry_values = summaries.select(
            *self.keys, "_block", carry_expr.alias("_carry")
        ).dropna(subset="_carry")
        return self.blocks.join(
            F.broadcast(carry_values), [*self.keys, "_block"], "left"
        )

    def _inside_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_block").orderBy("_order")

    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_block")
