"""Tests for catalog versioning, diffs and archiving."""

import json
from datetime import datetime

import pytest

from fareloom.operators.catalog import changes, polls, staging, versions
from fareloom.plans.build import build_catalog
from fareloom.plans.catalog_archive import CatalogArchive
from fareloom.sources import files
from fareloom.sources.feeds import CATALOGS, POLLS_SCHEMA
from fareloom.sources.store import LandingStore
from tests.support.compare import assert_same_rows
from tests.support.feeds import (
    MISSING,
    catalog,
    make_df,
    make_plan,
    make_landed_df,
    values,
    write_file,
)

# The catalogs, malformed prices and error pages in this module are synthetic test data.
OLD = catalog(make_plan("A", "ZAR 4800.00"))
NEW = catalog(make_plan("A", "ZAR 5200.00"))
OLD_RESERIALIZED = json.dumps(json.loads(OLD), sort_keys=True)


@pytest.fixture
def archived(spark):
    return lambda *payloads: staging.catalog_documents(
        make_landed_df(spark, CATALOGS, *payloads)
    )


def extract_prices(documents_df):
    return staging.catalog_prices(staging.catalog_items(documents_df))


def make_poll_log(spark, *payloads, first_id=1):
    """Create one poll per payload, using the poll ID as the day of the month."""
    return make_df(
        spark,
        POLLS_SCHEMA,
        [
            (n, "H1", datetime(2025, 8, n), payload)
            for n, payload in enumerate(payloads, first_id)
        ],
    )


def test_catalog_hash_ignores_formatting_but_not_item_order(archived):
    plan_a, plan_b = make_plan("A"), make_plan("B")
    hashes = values(
        archived(
            OLD, OLD_RESERIALIZED, catalog(plan_a, plan_b), catalog(plan_b, plan_a)
        ),
        "catalog_hash",
    )
    assert hashes[0] == hashes[1] and len(set(hashes)) == 3


def test_numbers_compare_by_value_and_duplicate_keys_use_last_value(spark, archived):
    payloads = [
        '{"items": [{"name": "A", "fee": 0.00001, "cap": 100}]}',
        '{"items": [{"name": "A", "fee": 1e-05, "cap": 1e2}]}',
        '{"items": [], "items": [{"name": "A", "fee": 7, "fee": 0.00001, "cap": 100.0}]}',
        '{"items": []},"x":1',
    ]
    hashes = values(archived(*payloads), "catalog_hash")
    assert hashes == hashes[:1] * 3
    assert changes.catalog_rule_changes(archived(*payloads)).isEmpty()
    assert values(
        polls.distinct_snapshots(make_poll_log(spark, *payloads)),
        "poll_id",
        "polls",
        "reason",
    ) == [(1, 3, None), (4, 1, "BAD_JSON")]


def test_detected_ts_is_parsed_from_first_ts_directory(archived):
    directories = [
        "ts=2025-08-15T09:00:00Z",
        "ts=2025-08-15T09%3A00%3A00Z",
        "ts=latest/ts=2025-08-15T09:00:00Z",
        "none",
    ]
    documents_df = archived(
        *(
            {"payload": OLD, "file_path": f"catalog/{directory}/a.json"}
            for directory in directories
        )
    )
    assert (
        values(documents_df, "detected_ts")
        == [datetime(2025, 8, 15, 9)] * 2 + [None] * 2
    )


def test_current_catalog_allows_future_versions_and_ranks_undated_first(archived):
    future = catalog(effective="2099-01-01T00:00:00Z")
    undated = catalog(effective=MISSING)
    assert values(versions.catalog_current(archived(future, OLD)), "row_id") == [1]
    assert values(
        versions.catalog_current(archived(undated, future, catalog(effective="soon"))),
        "row_id",
    ) == [1]


def test_diff_classifies_by_amount_and_never_matches_null_periods(archived):
    no_period_plan = make_plan("no period", "USD 1", period=MISSING)
    before = catalog(
        make_plan("same", "USD 1"),
        make_plan("dearer", "USD 1"),
        make_plan("garbled", "USD 1"),
        no_period_plan,
    )
    after = catalog(
        make_plan("same", "USD 1.00"),
        make_plan("dearer", "USD 2"),
        make_plan("garbled", "USD abc"),
        no_period_plan,
    )
    documents_df = archived(OLD, before, after)
    assert values(
        versions.catalog_diff(documents_df, extract_prices(documents_df)),
        "item_name",
        "change_type",
    ) == [
        ("dearer", "CHANGED"),
        ("garbled", "REMOVED"),
        ("no period", "ADDED"),
        ("no period", "REMOVED"),
        ("same", "UNCHANGED"),
    ]


def test_diff_compares_duplicate_document_with_itself(archived):
    documents_df = archived(OLD, NEW, NEW)
    assert (
        values(
            versions.catalog_diff(documents_df, extract_prices(documents_df)),
            "change_type",
        )
        == ["UNCHANGED"] * 4
    )


def test_price_history_uses_latest_version_per_date_and_restarts_after_gap(archived):
    monthly_prices = [
        (1, ["USD 9"]),
        (1, ["USD 1"]),
        (2, ["USD 1", "USD 0.5"]),
        (3, []),
        (4, ["USD 1"]),
    ]
    documents_df = archived(
        *(
            catalog(make_plan("A", *prices), effective=f"2025-0{month}-01")
            for month, prices in monthly_prices
        )
    )
    history_df = changes.catalog_price_history(
        documents_df, extract_prices(documents_df)
    )
    assert values(history_df, "valid_from", "valid_to", "list_price") == [
        (datetime(2025, 1, 1), datetime(2025, 3, 1), 1),
        (datetime(2025, 4, 1), None, 1),
    ]


def test_json_null_fields_count_as_present_in_rule_changes_and_schema_drift(archived):
    documents_df = archived(
        catalog(make_plan("A", terms="x", bags={"kg": 1})),
        catalog(make_plan("A", rules=None, bags={"kg": None})),
    )
    assert values(
        changes.catalog_rule_changes(documents_df), "field_name", "change_type"
    ) == [
        ("bags", "CHANGED"),
        ("rules", "ADDED"),
        ("terms", "REMOVED"),
    ]
    drift = values(
        changes.catalog_schema_drift(documents_df), "json_path", "change_type"
    )
    assert drift == [("$.items[].rules", "ADDED"), ("$.items[].terms", "REMOVED")]


def test_activation_log_flags_rollbacks_and_skips_error_pages(spark):
    activations_df = polls.catalog_activation_log(
        make_poll_log(spark, OLD, "<html>", OLD_RESERIALIZED, NEW, OLD),
        make_landed_df(spark, CATALOGS, OLD),
    )
    assert values(
        activations_df, "activation", "polls", "is_revert", "is_archived"
    ) == [
        (1, 2, False, True),
        (2, 1, False, False),
        (3, 1, True, True),
    ]


def test_archive_reindex_preserves_hubs_content_and_timestamps(
    spark, awkward_store, tmp_path
):
    archive = CatalogArchive(spark, str(tmp_path))
    archive.capture(LandingStore(spark, awkward_store).polls(), "all")
    captured_versions = archive.versions().drop("poll_id").collect()
    archive.reindex()
    assert captured_versions
    assert_same_rows(archive.versions().drop("poll_id").collect(), captured_versions)


def test_capture_skips_manually_or_previously_archived_content(spark, tmp_path):
    write_file(
        tmp_path,
        "catalog/hub=H1/effective_date=2025-07-01/ts=2025-07-01T09:00:00Z/by_hand.json",
        OLD,
    )
    archive = CatalogArchive(spark, str(tmp_path))
    for batch_id in ("monday", "monday", "tuesday"):
        archive.capture(
            make_poll_log(spark, OLD_RESERIALIZED, NEW, "<html>", OLD, NEW, "<html>"),
            batch_id,
        )

    assert values(archive.versions(), "poll_id") == [None, 2]
    assert (
        values(archive.rejected_polls(), "poll_id", "polls", "reason")
        == [(3, 2, "BAD_JSON")] * 2
    )
    diff_df = build_catalog(spark, str(tmp_path), str(tmp_path / "warehouse")).models[
        "catalog_diff"
    ]
    assert values(diff_df, "previous_amount", "current_amount") == [(4800, 5200)]


def test_next_capture_completes_interrupted_capture_despite_late_arriving_poll(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_documents", raise_interrupted)
        CatalogArchive(spark, str(tmp_path)).capture(
            make_poll_log(spark, OLD, first_id=5), "stopped"
        )

    archive = CatalogArchive(spark, str(tmp_path))
    archive.capture(make_poll_log(spark, OLD_RESERIALIZED, NEW), "next")
    assert sorted(values(archive.documents(), "payload")) == sorted([OLD, NEW])
