"""Tests that hot-key joins and lookups avoid partition skew and that far-future dates do not cause row explosion."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from fareloom.operators import grouping
from fareloom.operators.bookings.matching import cross_source_matches
from fareloom.operators.catalog import staging as catalogs
from fareloom.operators.catalog.pricing import OFFER_KEY, with_list_price
from fareloom.operators.catalog.versions import catalog_diff
from fareloom.operators.revenue import billing, fx
from fareloom.operators.revenue.payments import retry_matches
from fareloom.operators.revenue.staging import stage_events, stage_fx_rates
from fareloom.plans import intake
from fareloom.predictions.payment_failures import attempt_features
from fareloom.sources.feeds import CATALOGS, FX_QUOTES, RENEWALS, VUELING
from fareloom.sources.landing import disambiguate_stored_row_ids
from fareloom.sources.scratch import materialize
from tests.support.compare import assert_same_rows
from tests.support.feeds import (
    make_bookings_df,
    catalog,
    make_event,
    make_df,
    make_plan,
    make_fx_quote,
    make_landed_df,
    values,
    make_vueling_booking,
)

HOT_KEY_ROWS = 200


@pytest.fixture(autouse=True)
def small_stripes_and_no_broadcasts(settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(grouping, "ROWS_PER_STRIPE", 20)


def assert_not_skewed(df, expected_count):
    partition_sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    assert (
        sum(partition_sizes) == expected_count
        and max(partition_sizes) < expected_count / 3
    )


def stage_event_lines(spark, *lines):
    return materialize(stage_events(make_landed_df(spark, RENEWALS, *lines)))


def test_spread_join_matches_inner_join(spark):
    left_df = spark.range(300).selectExpr(
        "if(id < 150, 0, nullif(id % 9, 4)) AS key", "id % 100 AS a"
    )
    right_df = spark.range(120).selectExpr(
        "if(id < 50, 0, if(id < 90, 77, nullif(id % 5, 3))) AS key", "id AS b"
    )
    assert_same_rows(
        grouping.spread_join(left_df, right_df, ["key"]).collect(),
        left_df.join(right_df, "key").collect(),
    )


def test_row_id_disambiguation_avoids_skew_on_heavily_duplicated_line(spark):
    lines_df = spark.range(2000).selectExpr(
        "if(id < 1990, 0, id) AS row_id", "if(id % 3 = 0, 'other', NULL) AS payload"
    )
    numbered_df = disambiguate_stored_row_ids(lines_df)
    assert_not_skewed(numbered_df, 2000)
    assert sorted(values(numbered_df, "row_id")) == list(range(2000))
    assert_same_rows(
        numbered_df.select("payload").collect(), lines_df.select("payload").collect()
    )


def test_row_id_disambiguation_preserves_nested_values(spark):
    booking_df = materialize(
        intake.screen(
            VUELING,
            make_landed_df(spark, VUELING, json.dumps([make_vueling_booking("X")])),
        )
    )
    numbered_rows = disambiguate_stored_row_ids(booking_df.union(booking_df)).collect()
    assert len({row.row_id for row in numbered_rows}) == 2
    assert [row.bookings for row in numbered_rows] == [booking_df.first().bookings] * 2


def test_double_billing_avoids_skew_on_hot_subscription(spark):
    events_df = stage_event_lines(
        spark, *(make_event(eventId=f"e{n}") for n in range(HOT_KEY_ROWS))
    )
    assert_not_skewed(
        billing.double_billing(events_df), HOT_KEY_ROWS * (HOT_KEY_ROWS - 1) // 2
    )


def test_retry_matching_avoids_skew_on_hot_invoice(spark):
    events_df = stage_event_lines(
        spark,
        *(make_event(success=outcome) for outcome in ["true", "false"] * HOT_KEY_ROWS),
    )
    assert_not_skewed(retry_matches(events_df, events_df, 14), HOT_KEY_ROWS**2)


def test_cross_source_matching_avoids_skew_on_hot_passenger_name(spark):
    rows = (
        {"source_system": system, "booking_id": f"B{n}"}
        for system in ("Amadeus", "Sabre")
        for n in range(HOT_KEY_ROWS)
    )
    assert_not_skewed(
        cross_source_matches(make_bookings_df(spark, *rows)), HOT_KEY_ROWS**2
    )


def test_catalog_diff_avoids_skew_on_duplicate_documents(spark):
    documents_df = catalogs.catalog_documents(
        make_landed_df(
            spark, CATALOGS, *[catalog(make_plan("A", "USD 1"))] * HOT_KEY_ROWS
        )
    )
    assert_not_skewed(
        catalog_diff(
            documents_df, catalogs.catalog_prices(catalogs.catalog_items(documents_df))
        ),
        HOT_KEY_ROWS**2,
    )


def test_list_price_lookup_avoids_skew_on_same_offer_and_timestamp(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    offer_columns = dict.fromkeys(OFFER_KEY, F.lit("A"))
    price_changed_at = datetime(2025, 7, 10)
    charges_df = (
        spark.range(HOT_KEY_ROWS)
        .selectExpr("id AS row_id", "TIMESTAMP_NTZ '2025-07-15' AS at")
        .withColumns(offer_columns)
    )
    intervals = [
        (datetime(2025, 1, 1), price_changed_at, 10),
        (price_changed_at, None, 12),
    ]
    history_df = make_df(
        spark,
        "valid_from timestamp_ntz, valid_to timestamp_ntz, list_price int",
        intervals,
    )
    priced_df = with_list_price(
        materialize(charges_df),
        materialize(history_df.withColumns(offer_columns)),
        "at",
        "price",
    )
    assert_not_skewed(priced_df.filter("price = 12"), HOT_KEY_ROWS)


def test_attempt_history_join_avoids_skew_on_same_subscription_and_day(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    prior_failure = make_event(
        eventId="first", success="false", eventDateTime="01/Jan/2024:09:00:00 +0000"
    )
    features_df = attempt_features(
        stage_event_lines(
            spark,
            prior_failure,
            *(make_event(eventId=f"e{n}") for n in range(HOT_KEY_ROWS)),
        )
    )
    assert_not_skewed(features_df.filter("last_day_failed = 1"), HOT_KEY_ROWS)


def test_open_ended_quota_matches_later_charges_without_row_explosion(
    spark, monkeypatch
):
    left_row_counts = []
    monkeypatch.setattr(
        billing,
        "spread_join",
        lambda *args: left_row_counts.append(args[0].count())
        or grouping.spread_join(*args),
    )
    periods = [
        ("2025-07-01", "9999-12-31"),
        ("2025-06-01", "2025-06-30"),
        ("9999-01-01", "9999-01-31"),
    ]
    events_df = stage_event_lines(
        spark,
        *(
            make_event(eventId=start, quotaFromDate=start, quotaToDate=end)
            for start, end in periods
        ),
    )
    assert values(
        billing.double_billing(events_df),
        "first_row_id",
        "second_row_id",
        "overlap_days",
    ) == [(1, 3, 31)]
    assert left_row_counts[0] <= 5


def test_fx_as_of_lookup_returns_only_requested_days_despite_large_quote_gaps(spark):
    quotes = [
        make_fx_quote("USD", 1, "2025-07-01"),
        make_fx_quote("USD", 2, "2025-07-01"),
        make_fx_quote("USD", None, "2025-07-02"),
    ]
    rates_df = stage_fx_rates(
        make_landed_df(spark, FX_QUOTES, *quotes, make_fx_quote("USD", 9, "9999-12-31"))
    )
    days = [date(2025, 6, 30), date(2025, 7, 1), date(5000, 1, 1)]
    result_df = fx.fx_rates_as_of(
        make_df(spark, "currency string, day date", [("USD", day) for day in days * 2]),
        rates_df,
    )
    assert values(result_df, "day", "eur_per_unit") == list(zip(days, [None, 2, 2]))
