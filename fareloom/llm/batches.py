"""Apply vectorized functions to a DataFrame in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareloom.session import default_settings

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Intermediate arrays use roughly 30 times as much memory as the input text.
BATCH_BYTES = 2 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes shuffle files as each job ends, for steps with materialized output."""
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_batch_bytes:
            combined_batch = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined_batch
    if buffer:
        yield pa.concat_batches(buffer)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
    min_batch_bytes: int = 0,
) -> DataFrame:
    """Apply ``func`` to each partition's non-empty batches. Each item it yields has one array per ``schema`` column.

    Input batches are coalesced until they reach ``min_batch_bytes``, to amortize per-batch overhead.
    """
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compute_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(_coalesce_batches(batches, min_batch_bytes)):
            result = pa.table(list(columns), schema=arrow_schema)
            yield from result.to_batches(
                1 + len(result) * BATCH_BYTES // (1 + result.nbytes)
            )
        # Spark keeps idle workers alive, and each would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(compute_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    min_batch_bytes: int = 0,
) -> DataFrame:
    """Apply a stateless function to each batch using ``map_partitions``."""
    return map_partitions(df, partial(map, func), schema, min_batch_bytes)
