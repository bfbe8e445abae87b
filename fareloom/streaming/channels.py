"""Multiplex streams with different schemas into one query so they share micro-batches and a checkpoint."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.operators.frames import union_all


def multiplex_streams(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union named streams into one with a struct column per input. Each row has exactly one non-null struct."""
    return union_all(
        stream.select(F.struct("*").alias(name)) for name, stream in streams.items()
    )


def demultiplex_stream(multiplexed: DataFrame, name: str) -> DataFrame:
    """Extract the named stream's rows from a multiplexed DataFrame."""
    return multiplexed.filter(F.col(name).isNotNull()).select(f"{name}.*")
