"""Replay historical data through a streaming job for backfills or testing."""

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from fareloom.operators.frames import union_all
from fareloom.session import run_concurrently
from fareloom.sources.scratch import new_scratch_path


def replay(
    tables: Sequence[DataFrame],
    arrival_order: Column,
    start_query: Callable[..., StreamingQuery],
    deliveries: int = 2,
) -> None:
    """Replay tables as file streams in ``deliveries`` batches of similar size, in ascending ``arrival_order``.

    After each batch is written, ``start_query`` receives one stream per table and must return a query that
    stops once it has processed all available data. Batches therefore run separately, with a restart between them.
    """
    spark = tables[0].sparkSession
    position = arrival_order.cast("double")
    positions = union_all(table.select(position.alias("position")) for table in tables)
    boundaries = positions.approxQuantile(
        "position", [i / deliveries for i in range(1, deliveries)], 0.01
    )
    sources = [(table, new_scratch_path(spark, "inbox")) for table in tables]
    for lower, upper in pairwise([-math.inf, *boundaries, math.inf]):
        in_batch = (position > lower) & (position <= upper)
        run_concurrently(
            spark,
            [
                partial(table.filter(in_batch).write.parquet, path, "append")
                for table, path in sources
            ],
        )
        start_query(
            *(
                spark.readStream.schema(table.schema).parquet(path)
                for table, path in sources
            )
        ).awaitTermination()
