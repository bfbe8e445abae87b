"""Tests that skew-resistant grouping operators match the equivalent window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fareloom.operators.grouping import (
    OrderedRows,
    first_per_key,
    last_per_key,
    with_key_aggregates,
    with_sparse_key_aggregates,
)
from tests.support.compare import assert_same_rows


@pytest.fixture
def rows(spark):
    """Skewed DataFrame where half of the rows share one key and a fifth of the values are null."""
    return spark.range(2000).selectExpr(
        "if(id % 2 = 0, 20, id % 41) AS key", "id", "nullif(id % 5, 0) AS value"
    )


def test_first_and_last_per_key_return_whole_rows(rows):
    for dedup_fn, sort_order in (
        (first_per_key, F.asc("id")),
        (last_per_key, F.desc("id")),
    ):
        ranked_df = rows.withColumn(
            "rank", F.rank().over(Window.partitionBy("key").orderBy(sort_order))
        )
        assert_same_rows(
            dedup_fn(rows, ["key"], F.col("id")).collect(),
            ranked_df.filter("rank = 1").drop("rank").collect(),
        )


def test_key_aggregates_match_window_aggregates(rows):
    result_df = with_key_aggregates(
        rows, ["key"], {"total": F.sum("value")}, F.col("id")
    )
    assert_same_rows(
        result_df.collect(),
        rows.select("*", F.sum("value").over(Window.partitionBy("key"))).collect(),
    )


def test_sparse_key_aggregates_match_window_aggregates_on_skewed_data(rows):
    result_df = with_sparse_key_aggregates(
        rows, ["key"], {"total": F.sum("value")}, F.col("id")
    )
    assert_same_rows(
        result_df.collect(),
        rows.select("*", F.sum("value").over(Window.partitionBy("key"))).collect(),
    )


def test_key_aggregates_distribute_hot_key_across_partitions(rows, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    hot_key_df = with_key_aggregates(
        rows, ["key"], {"total": F.sum("value")}, F.col("id")
    ).filter("key = 20")
    assert hot_key_df.select(F.spark_partition_id(), "total").distinct().count() == 8


def test_ordered_rows_computes_lag_lead_and_running_count_across_blocks(rows, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    value = F.col("value")
    ordered = OrderedRows.of(rows, ["key"], F.col("id"))
    assert ordered.blocks.filter("key = 20").select("_block").distinct().count() >= 4

    result = (
        ordered.with_previous("before", value)
        .with_next("after", value)
        .with_running_count("large", value > 2)
    )
    window = Window.partitionBy("key").orderBy("id")
    expected_df = rows.select(
        "*",
        *(
            column.over(window)
            for column in (F.lag(value), F.lead(value), F.count_if(value > 2))
        )
    )
    assert_same_rows(result.rows.collect(), expected_df.collect())
