"""Helpers for aliasing and caching column expressions and avoiding repeated evaluation."""

from collections.abc import Callable, Mapping
from functools import cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

T = TypeVar("T")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [column.alias(name) for name, column in columns.items()]


def evaluate_once(columns: Mapping[str, Column]) -> Column:
    """Wrap expensive columns in a generator for ``select``, so each is evaluated once per row.

    With ``withColumns``, the optimizer inlines an expression into every filter that uses it, which
    would reparse a record for each check. Filters on a generator's output cannot be pushed below it.
    """
    return F.inline(F.array(F.struct(*alias_columns(columns))))


def built_once(build: Callable[..., T]) -> Callable[..., T]:
    """Memoize an expression builder per Spark application. Its arguments must be hashable.

    Each Column method makes about a dozen JVM calls. For a feed's parsers, this adds up to
    a large fraction of a second, which would otherwise be spent on every job and micro-batch.
    """
    cached_build = cache(lambda _spark_context, *args: build(*args))

    @wraps(build)
    def wrapper(*args):
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
