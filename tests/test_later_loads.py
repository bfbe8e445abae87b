"""Tests for parsing, shuffle and scan behavior in incremental builds."""

import json
import os
from pathlib import Path

from pyspark.sql import functions as F

from fareloom.plans import build, intake, publishing
from fareloom.queries import warehouse as queries
from fareloom.sources.feeds import FX_QUOTES, RENEWALS, TENANTS, VUELING
from fareloom.sources.landing import disambiguate_stored_row_ids
from fareloom.sources.scratch import materialize
from fareloom.sources.store import LandingStore
from tests.support import compare
from tests.support.feeds import (
    make_event,
    make_fx_quote,
    make_tenant,
    make_vueling_booking,
)
from tests.support.plans import record_shuffles


def _write_feed_file(root, feed, name, *lines):
    path = Path(root, feed.folder, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines))
    return path


def test_two_loads_parse_each_record_once(spark, awkward_store, monkeypatch):
    parsed_counts = {RENEWALS: [], VUELING: []}
    original_screen = intake.screen

    def screen_spy(feed, records):
        if feed in parsed_counts:
            parsed_counts[feed].append(records.count())
        return original_screen(feed, records)

    monkeypatch.setattr(intake, "screen", screen_spy)
    queries.warehouse_publish(spark, awkward_store)
    for feed, (first_count, second_count) in parsed_counts.items():
        assert (
            first_count
            and first_count + second_count
            == LandingStore(spark, awkward_store).read(feed).count()
        )


def test_incremental_build_handles_new_modified_and_deleted_files(
    spark, warehouse, tmp_path
):
    root = str(tmp_path / "landing")
    _write_feed_file(root, RENEWALS, "first one.json", make_event(), make_event(), "{")
    rates_path = _write_feed_file(
        root, FX_QUOTES, "rates.json", make_fx_quote("EUR", "2")
    )
    _write_feed_file(root, TENANTS, "kept.json", make_tenant())
    deleted_path = _write_feed_file(root, TENANTS, "withdrawn.json", make_tenant("BB"))
    initial_build = build.build_revenue(spark, root, warehouse.root, rules=())

    os.utime(
        _write_feed_file(
            root,
            RENEWALS,
            "backdated.json",
            make_event(),
            make_event(eventId="e2"),
            make_event(eventId="e2"),
        ),
        (1, 1),
    )
    rates_path.write_text(make_fx_quote("EUR", "1"))
    deleted_path.unlink()
    incremental_models = build.build_revenue(
        spark, root, warehouse.root, rules=(), previous=initial_build
    ).models
    assert (
        incremental_models["stg_subscription_events"].count(),
        spark.table("feed_quarantine").count(),
    ) == (5, 1)
    for name, expected_df in build.build_revenue(
        spark, root, warehouse.root, rules=()
    ).models.items():
        compare.assert_same_rows(
            incremental_models[name].collect(), expected_df.collect()
        )


def test_row_id_disambiguation_does_not_shuffle_unique_rows(
    spark, settings, monkeypatch, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    lines_df = materialize(
        spark.range(100).select(
            (F.col("id") % 99).alias("row_id"), F.lit("line").alias("payload")
        )
    )
    disambiguated_df = disambiguate_stored_row_ids(lines_df)
    shuffles = record_shuffles(monkeypatch, capsys)
    assert materialize(disambiguated_df).count() == 100
    assert shuffles and ["row_id", "payload"] not in shuffles


def test_reader_session_packs_small_files_into_one_partition(spark, tmp_path):
    for i in range(300):
        _write_feed_file(
            tmp_path, VUELING, f"{i}.json", json.dumps([make_vueling_booking()])
        )
    reader = publishing.reader_session(spark)
    reader.conf.set("spark.sql.files.minPartitionNum", "1")
    assert (
        reader.read.text(
            str(tmp_path / VUELING.folder), wholetext=True
        ).rdd.getNumPartitions()
        == 1
    )
