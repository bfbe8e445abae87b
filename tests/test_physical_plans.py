"""Tests for physical plan properties that affect job performance at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from fareloom.cli import QUERIES
from fareloom.operators.catalog import polls
from fareloom.queries import inputs
from fareloom.sources.feeds import RENEWALS
from fareloom.sources.store import LandingStore

# The JVM interprets larger methods instead of JIT-compiling them, which makes a stage several times slower.
JIT_LIMIT_BYTES = 8000

LAZY_QUERIES = (
    "fct_mrr_alloc",
    "mrr_daily_fx",
    "deferred_revenue",
    "bookings_standardized",
    "top_routes",
    "stg_catalog_prices",
)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_core_plans_avoid_expensive_operators_and_fit_jit_limit(
    spark, small_store, plan_of, settings, name
):
    settings({"spark.sql.adaptive.enabled": "false"})
    df = QUERIES[name](spark, small_store)
    assert not re.search(
        "EvalPython|InPandas|Cartesian|NestedLoop|SinglePartition", plan_of(df)
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))))
        < JIT_LIMIT_BYTES
    )


def test_json_is_parsed_once_regardless_of_downstream_filters(
    spark, small_store, plan_of
):
    events_df = (
        inputs.events(spark, small_store)
        .where("is_success AND amount_native > 0")
        .dropna()
    )
    assert plan_of(events_df).count("from_json") == 1


def test_landed_at_filter_is_pushed_down_and_unused_columns_are_pruned(
    spark, small_store, plan_of
):
    bookings_df = inputs.standardized_bookings(spark, small_store).where(
        inputs.landed_before(inputs.HALF_YEAR_CLOSE)
    )
    plan = plan_of(bookings_df, "formatted")
    assert plan.count("LessThan(landed_at") == 3
    assert not re.search("ReadSchema.*file_path", plan)


def test_lookups_are_broadcast_only_below_threshold(
    spark, small_store, plan_of, settings
):
    assert plan_of(inputs.fact(spark, small_store)).count("BroadcastHashJoin") == 3
    settings({"spark.sql.autoBroadcastJoinThreshold": "100b"})
    assert "Broadcast" not in plan_of(inputs.fact(spark, small_store))


def test_catalog_current_applies_window_group_limit_before_shuffle(
    spark, small_store, plan_of
):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(QUERIES["catalog_current"](spark, small_store)),
    )


def test_store_scan_does_not_shuffle(spark, sample_store, plan_of):
    assert "Exchange" not in plan_of(LandingStore(spark, sample_store).read(RENEWALS))


@pytest.mark.parametrize(
    "name",
    [
        "catalog_change_feed",
        "catalog_quality_report",
        "catalog_price_history",
        "catalog_rule_changes",
        "catalog_schema_drift",
        "dim_plan",
    ],
)
def test_archive_is_scanned_once_across_report_steps(
    spark, small_store, plan_of, monkeypatch, name
):
    plans, write_parquet = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, *args: plans.append(plan_of(writer._df))
        or write_parquet(writer, *args),
    )
    plans.append(plan_of(QUERIES[name](spark, small_store)))
    assert len(re.findall(r"FileScan parquet \[[^]]*payload", "".join(plans))) == 1


def test_poll_deduplication_does_not_aggregate_or_shuffle_payloads(
    spark, small_store, plan_of
):
    plan_lines = plan_of(
        polls.distinct_snapshots(LandingStore(spark, small_store).polls())
    ).splitlines()
    assert not any(
        "payload" in line
        for line in plan_lines
        if "Aggregate" in line or "Exchange" in line
    )
