"""Stateful stream deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_keys(
    stream: DataFrame, keys: Sequence[str], state_ttl: str | None = None
) -> DataFrame:
    """Emit each key once, in its first micro-batch, dropping keys that contain nulls. Requires update mode.

    ``dropDuplicates`` would shuffle every duplicate of a key to one task, whereas an aggregation combines
    them map-side. ``current_timestamp`` is constant within a micro-batch, even on replay,
    so a key is new if and only if all its rows so far share one timestamp.

    Setting ``state_ttl`` (e.g. ``"90 days"``) uses a watermark to bound the state instead: a key that reappears
    more than that long after it arrived counts as new. The watermark is on processing time, so no row is late.
    """
    timestamped = (
        stream.select(*keys).dropna().withColumn("batch_time", F.current_timestamp())
    )
    if state_ttl:
        return (
            timestamped.withWatermark("batch_time", state_ttl)
            .dropDuplicatesWithinWatermark(list(keys))
            .select(*keys)
        )
    seen_keys = timestamped.groupBy(*keys).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return seen_keys.filter("is_new").select(*keys)
