"""Scratch storage shared by all executors, for intermediate results and trial runs."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.session import is_local
from fareloom.sources import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Lookup tables up to this Parquet size are worth broadcasting to avoid shuffling a wide table.
_BROADCAST_THRESHOLD_BYTES = 16 << 20

# A function that writes a DataFrame to storage and reads it back, like ``materialize``.
Materializer = Callable[[DataFrame], DataFrame]

_scratch_dirs: dict[str, str] = {}
_scratch_dirs_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to the system temp directory."""
    configured = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured:
        return configured
    if is_local(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can read and write"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory. Data written there is kept until the application exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    with _scratch_dirs_lock:
        if checkpoint_dir not in _scratch_dirs:
            _scratch_dirs[checkpoint_dir] = files.make_temporary_folder(
                spark, checkpoint_dir
            )
    return f"{_scratch_dirs[checkpoint_dir]}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the scratch directory and read it back, so it is computed only once.

    Unlike caching, this truncates the lineage, survives executor loss, allows column pruning
    and gives the optimizer accurate size statistics.
    """
    return _materialize_at(rows, new_scratch_path(rows.sparkSession, "rows"))


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table for a join, adding a broadcast hint if its size on disk is within the threshold."""
    lookup = materialize(rows)
    return (
        F.broadcast(lookup)
        if files.bytes_to_scan(lookup) <= _BROADCAST_THRESHOLD_BYTES
        else lookup
    )


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer whose tables are deleted on exit, so intermediate results do not accumulate."""
    with files.temporary_folder(spark, get_checkpoint_dir(spark)) as temp_dir:
        yield lambda rows: _materialize_at(rows, f"{temp_dir}/rows-{uuid.uuid4().hex}")


def _materialize_at(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
