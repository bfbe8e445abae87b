"""Helpers for configuring the Spark session and running actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Results never depend on these settings; they only affect performance and reliability.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    # Jobs and micro-batches repeat the same parsing stages; these settings let them share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("fareloom").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, object]
) -> Iterator[None]:
    """Apply defaults for config keys not already set on the session, and unset them on exit."""
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so small jobs can use task slots that large jobs leave idle.

    Results are returned in input order. Exceptions are raised only after all actions have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
