"""Start streaming queries that write each micro-batch to stored tables exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fareloom.session import default_settings
from fareloom.sources.warehouse import Warehouse

# Unbounded state outgrows the heap, so store it on disk in RocksDB and checkpoint only the changelog.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, str], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch and a batch name stable across replays.

    If ``every`` is set to a trigger interval, such as ``"1 minute"``, the query runs until stopped.
    Otherwise, it processes all available files and terminates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Force evaluation so that stateful operators commit, even on a replay that writes nothing.
        batch_df.persist().write.format("noop").mode("append").save()
        try:
            write_batch(batch_df, f"{name}-{batch_id}")
        finally:
            batch_df.unpersist()

    writer = stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with default_settings(stream.sparkSession, _STATE_STORE_DEFAULTS):
        return writer.start(checkpointLocation=warehouse.checkpoint(name))
