"""General-purpose DataFrame helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.functions.text import null_if_marker


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def normalize_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast columns to strings, converting JSON null and the string ``null`` (case-insensitive) to SQL NULL."""
    return df.withColumns(
        {name: null_if_marker(F.col(name).cast("string")) for name in columns}
    )
