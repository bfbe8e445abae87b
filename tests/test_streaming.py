"""Tests that streaming output matches batch output regardless of arrival order or crash recovery."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fareloom.functions.dates import epoch, seconds_between
from fareloom.plans.catalog_archive import CatalogArchive
from fareloom.queries import inputs
from fareloom.sources import tables
from fareloom.sources.feeds import BOOKING_FEEDS, CATALOGS, FX_QUOTES, RENEWALS, SABRE
from fareloom.sources.landing import LandingZone
from fareloom.sources.store import LandingStore
from fareloom.streaming import payments, staging
from fareloom.streaming.replay import replay
from tests.support.compare import assert_table_matches_sql
from tests.support.faults import fail_after_write, fail_before_write
from tests.support.feeds import (
    amadeus,
    make_event,
    make_landed_df,
    sabre,
    values,
    write_file,
)


@pytest.fixture
def source(spark, awkward_store):
    return LandingStore(spark, awkward_store)


def replay_with_crash(feed_dfs, arrival_order, start_query, fault):
    """Replay the feeds in three micro-batches. The second fails once, so Spark retries it from the checkpoint."""
    batch_faults = iter([None, fault, None])

    def start_after_crash(*streams):
        if batch_fault := next(batch_faults):
            with batch_fault:
                start_query(*streams).awaitTermination()
        return start_query(*streams)

    replay(feed_dfs, arrival_order, start_after_crash, deliveries=3)


@pytest.mark.parametrize(
    "job_type, table_name, name",
    [
        (payments.FailureRates, "payment_failure_rates", "stream_failure_rates"),
        (payments.RetryMatches, "invoice_attempts", "stream_retry_matches"),
        (payments.SubscriptionStanding, "payment_signals", "stream_subscription_state"),
    ],
)
def test_payment_streams_handle_out_of_order_events(
    source, warehouse, job_type, table_name, name
):
    replay_with_crash(
        [source.read(RENEWALS)],
        F.hash("row_id"),
        job_type(warehouse).start,
        fail_after_write(table_name),
    )
    assert_table_matches_sql(job_type(warehouse).table.read(), source.root, name)


def test_each_line_is_staged_or_quarantined_exactly_once(source, warehouse):
    job = staging.EventStaging(warehouse)
    lines_df = source.read(RENEWALS)
    replay_with_crash(
        [lines_df],
        F.hash("row_id"),
        job.start,
        fail_before_write("quarantine_renewal_lines"),
    )
    assert_table_matches_sql(job.table.read(), source.root, "stg_subscription_events")
    written_row_ids = values(job.table.read(), "row_id") + values(
        job.quarantine.read(), "row_id"
    )
    assert sorted(written_row_ids) == values(lines_df, "row_id")


def test_deduplication_recovers_state_without_rewriting_first_arrivals(
    source, warehouse
):
    job = staging.EventDeduplication(warehouse)
    fault = fail_after_write("stg_events_first_arrival")
    replay_with_crash(
        [source.read(RENEWALS)],
        seconds_between(epoch(), F.col("landed_at")),
        job.start,
        fault,
    )
    assert_table_matches_sql(job.table.read(), source.root, "stream_events_dedupe")
    assert [commit.batch for commit in job.table.commits()] == [
        f"event_dedupe-{batch_id}" for batch_id in range(3)
    ]


def test_deduplication_emits_duplicate_after_state_expires(spark, warehouse):
    job = staging.EventDeduplication(warehouse, forget_after="1 millisecond")
    lines_df = make_landed_df(
        spark, RENEWALS, *(make_event(eventId=event_id) for event_id in "aabbaa")
    )
    replay([lines_df], F.col("row_id"), job.start, deliveries=3)
    assert values(job.table.read(), "row_id", "event_id") == [
        (1, "a"),
        (3, "b"),
        (5, "a"),
    ]


def test_late_fx_quotes_revalue_earlier_events(spark, source, warehouse):
    job = payments.MonthlyRevenue(warehouse)
    start_query = partial(job.start, clients=inputs.clients(spark, source.root))
    fault = fail_before_write("closing_quotes")
    replay_with_crash(
        [source.read(RENEWALS), source.read(FX_QUOTES)],
        F.hash("row_id"),
        start_query,
        fault,
    )
    assert_table_matches_sql(job.table.read(), source.root, "stream_mrr_monthly")


def test_catalog_capture_is_idempotent_on_batch_replay(
    spark, source, warehouse, tmp_path
):
    archive = CatalogArchive(spark, str(tmp_path / "landing"))
    job = staging.CatalogCapture(warehouse, archive)
    replay_with_crash(
        [source.polls()], F.col("poll_id"), job.start, fail_after_write("versions")
    )
    assert_table_matches_sql(archive.versions(), source.root, "stream_catalog_capture")
    assert archive.documents().count() == archive.versions().count()


def test_running_stream_ingests_raw_files_while_another_feed_is_idle(
    spark, warehouse, tmp_path
):
    zone = LandingZone(spark, str(tmp_path / "landing"))
    job = staging.BookingStaging(warehouse)
    for feed in BOOKING_FEEDS:
        (tmp_path / "landing" / feed.folder).mkdir(parents=True)
    query = job.start(*map(zone.stream, BOOKING_FEEDS), every="100 milliseconds")
    try:
        for path, text in (
            ("csv/amadeus/1.csv", amadeus()),
            ("csv/sabre/1.csv", f"END OF EXTRACT\n{sabre()}"),
        ):
            write_file(tmp_path / "landing", path, f"header\n{text}\n")
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(values(job.table.read(), "source_system")) == ["Amadeus", "Sabre"]
    assert values(job.quarantines[SABRE].read(), "file_path", "record") == [
        ("csv/sabre/1.csv", "END OF EXTRACT")
    ]


def test_booking_staging_recovers_without_data_loss_or_duplicates(source, warehouse):
    job = staging.BookingStaging(warehouse)
    replay_with_crash(
        list(map(source.read, BOOKING_FEEDS)),
        F.hash("row_id"),
        job.start,
        fail_after_write("stg_bookings"),
    )
    assert_table_matches_sql(job.table.read(), source.root, "stg_bookings")


def test_streamed_catalog_tables_and_views_match_batch_build(spark, source, warehouse):
    job = staging.CatalogStaging(warehouse)
    catalog_files_df = source.read(CATALOGS)
    replay_with_crash(
        [catalog_files_df],
        F.hash("row_id"),
        job.start,
        fail_before_write("stg_catalog_versions"),
    )
    assert_table_matches_sql(job.table.read(), source.root, "stg_catalog_versions")
    assert_table_matches_sql(
        job.tables["stg_catalog_prices"].read(), source.root, "stg_catalog_prices"
    )
    assert_table_matches_sql(
        spark.table("catalog_current"), source.root, "catalog_current"
    )
    assert_table_matches_sql(spark.table("catalog_diff"), source.root, "catalog_build")
    assert (
        job.table.read().count() + job.quarantine.read().count()
        == catalog_files_df.count()
    )


def test_duplicate_lines_get_distinct_row_ids_matching_batch_read(
    spark, warehouse, tmp_path
):
    zone = LandingZone(spark, str(tmp_path / "landing"))
    job = staging.EventStaging(warehouse)
    write_file(tmp_path / "landing", "json/mrr/events/a.jsonl", f"{make_event()}\n" * 3)
    job.start(zone.stream(RENEWALS)).awaitTermination()
    row_ids = values(job.table.read(), "row_id")
    assert len(set(row_ids)) == 3 and row_ids == values(zone.read(RENEWALS), "row_id")


@pytest.mark.parametrize(
    "job_type, state, column, wanted",
    [
        (
            payments.SubscriptionStanding,
            "payment_signals",
            "open_failures",
            [0, 0, 1, 1, 1, 1],
        ),
        (payments.RetryMatches, "invoice_attempts", "invoice_id", ["i0", "i5"]),
    ],
)
def test_small_batch_reads_only_affected_state_partitions(
    spark, warehouse, tmp_path, monkeypatch, job_type, state, column, wanted
):
    zone = LandingZone(spark, str(tmp_path / "landing"))
    job = job_type(warehouse)
    state_table = warehouse.table("state", state)

    def ingest_batch(success, *key_indices):
        lines = (
            make_event(
                success=success,
                subscriptionId=f"s{n}",
                invoiceId=f"i{n}",
                eventDateTime=f"09/Jul/202{n}:12:00:00 +0000",
            )
            for n in key_indices
        )
        write_file(
            tmp_path / "landing",
            f"json/mrr/events/{success}{len(state_table.commits())}.jsonl",
            "\n".join(lines),
        )
        job.start(zone.stream(RENEWALS)).awaitTermination()
        return {
            folder.name for folder in Path(state_table.commits()[-1].path).glob("*=*")
        }

    with monkeypatch.context() as patch:
        patch.setattr(tables, "COMPACT_AFTER_FOLDERS", 2)
        affected_partitions, *_ = [
            ingest_batch("false", *key_indices)
            for key_indices in ((0, 5), (1, 2), (3, 4))
        ]
    assert len(state_table.commits()) - len(state_table.superseded()) == 2
    # Corrupt the files in all other state partitions so that reading any of them would fail the batch.
    unaffected_files = [
        path
        for path in Path(state_table.path).rglob("*.parquet")
        if path.parent.name not in affected_partitions
    ]
    assert [path.write_bytes(b"unreadable") for path in unaffected_files]
    ingest_batch("true", 0, 5)
    assert values(job.table.read(), column) == wanted
