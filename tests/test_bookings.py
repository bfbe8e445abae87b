"""Tests for booking staging, dimensions, segment states and pricing. All records, valid or malformed, are synthetic."""

import hashlib
import json
from datetime import date, datetime, timezone
from decimal import Decimal

from fareloom.operators.bookings import dimensions, pricing, staging
from fareloom.operators.bookings.segments import current_segments
from fareloom.operators.revenue.fx import monthly_fx_rates
from fareloom.operators.revenue.staging import stage_fx_rates
from fareloom.queries import inputs
from fareloom.sources.feeds import AMADEUS, FX_QUOTES, SABRE, VUELING
from tests.support.compare import assert_same_rows
from tests.support.feeds import (
    amadeus,
    make_bookings_df,
    make_fx_quote,
    make_landed_df,
    sabre,
    values,
    make_vueling_booking,
)


def test_csv_parsing_preserves_raw_text_and_defaults_missing_fields_to_empty(spark):
    truncated_line = sabre().rsplit(",", 3)[0]
    raw_df = make_landed_df(
        spark,
        SABRE,
        sabre(name=' "null" ', ticket="0200000000001") + ",extra,more",
        truncated_line,
    )
    assert values(
        staging.flatten_sabre(raw_df), "passenger_name", "status", "ticketnumber"
    ) == [
        (' "null" ', "OK", "0200000000001"),
        ("PAX ONE", "", ""),
    ]


def test_invalid_csv_records_include_rejection_reason_and_raw_text(spark):
    misaligned_line = amadeus(name="ONE, PAX")
    validated_df = staging.screen_amadeus(
        make_landed_df(spark, AMADEUS, amadeus(), None, " \t", misaligned_line)
    )
    assert values(validated_df, "reason", "record") == [
        (None, None),
        ("EMPTY", None),
        ("EMPTY", " \t"),
        ("BAD_VALUE", misaligned_line),
    ]


def test_vueling_explodes_passengers_and_flights_and_repeats_price(spark):
    booking = make_vueling_booking(
        names=["Pax One", "Pax Two"],
        routes=["BCN,SVQ", "SVQ,LIS", "LIS,BCN"],
        total="800.40",
    )
    flat_df = staging.flatten_vueling(
        make_landed_df(
            spark,
            VUELING,
            json.dumps([booking, make_vueling_booking("NOBODY", names=[])]),
        )
    )
    assert (
        values(flat_df, "booking_reference", "price_total") == [("VVV001", 800.40)] * 6
    )


def test_invalid_vueling_value_drops_only_affected_rows(spark):
    partly_invalid = make_vueling_booking(routes=["BCN,SVQ", "SVQ,BCN"])
    partly_invalid["flights"][1]["departure_date"] = "20/01/2025"
    invalid_no_passengers = make_vueling_booking(names=[], total="n/a")
    raw_df = make_landed_df(
        spark,
        VUELING,
        json.dumps([partly_invalid]),
        json.dumps([invalid_no_passengers]),
        json.dumps(make_vueling_booking()),
    )
    assert values(staging.screen_vueling(raw_df), "reason") == [
        "BAD_VALUE",
        None,
        "BAD_JSON",
    ]
    assert values(staging.flatten_vueling(raw_df), "dep_stn") == ["BCN"]


def test_unified_bookings_fill_missing_columns_with_nulls_and_share_load_timestamp(
    spark,
):
    loaded_at = datetime(2025, 8, 1, tzinfo=timezone.utc)
    unified_df = staging.unify_bookings(
        staging.flatten_amadeus(make_landed_df(spark, AMADEUS, amadeus())),
        staging.flatten_sabre(make_landed_df(spark, SABRE, sabre())),
        staging.flatten_vueling(
            make_landed_df(spark, VUELING, json.dumps([make_vueling_booking()]))
        ),
        loaded_at,
    )
    assert values(
        unified_df, "source_system", "passenger_type", "class", "price_total"
    ) == [
        ("Amadeus", "A", None, None),
        ("Sabre", None, "ECONOMY", None),
        ("Vueling", "adult", None, 45.99),
    ]
    assert {load_time.timestamp() for load_time in values(unified_df, "loaded_at")} == {
        loaded_at.timestamp()
    }


def test_standardize_bookings_is_idempotent(spark, awkward_store):
    standardized_df = inputs.standardized_bookings(spark, awkward_store)
    assert_same_rows(
        staging.standardize_bookings(standardized_df).collect(),
        standardized_df.collect(),
    )


def test_booking_dimension_has_per_source_keys_and_uses_existing_route(spark):
    bookings_df = make_bookings_df(
        spark,
        {"destination": "ZZZ"},
        {"origin": "CCC"},
        {"source_system": "Sabre"},
        {"booking_id": None},
    )
    assert_same_rows(
        dimensions.booking_dimension(bookings_df)
        .select("booking_sk", "any_origin", "any_destination")
        .collect(),
        [
            (hashlib.md5(b"Amadeus|B1").hexdigest(), "CCC", "BBB"),
            (hashlib.md5(b"Sabre|B1").hexdigest(), "AAA", "BBB"),
            (None, "AAA", "BBB"),
        ],
    )


def test_booking_parts_have_unique_deterministic_keys_and_referential_integrity(
    spark, awkward_store
):
    df = inputs.standardized_bookings(spark, awkward_store)
    parts = dimensions.booking_parts(df)
    repartitioned_parts = dimensions.booking_parts(df.repartition(5))
    booking_keys = values(dimensions.booking_headers(df, parts), "booking_sk")
    assert len(set(booking_keys)) == len(booking_keys)
    for part_df, repartitioned_df in zip(parts, repartitioned_parts):
        rows = part_df.collect()
        assert len({row[0] for row in rows}) == len(rows)
        assert {row.booking_sk for row in rows} <= set(booking_keys)
        assert_same_rows(repartitioned_df.collect(), rows)


def test_segment_uses_latest_state_and_earliest_creation_time(spark):
    created_at = datetime(2025, 1, 1)
    bookings_df = make_bookings_df(
        spark,
        {
            "status": "XX",
            "landed_at": datetime(2025, 3, 1),
            "booking_created_at": datetime(2025, 2, 1),
        },
        {
            "status": "HK",
            "landed_at": datetime(2025, 2, 1),
            "booking_created_at": created_at,
            "ticket_number": "1",
        },
        {"origin": None},
    )
    states = values(
        current_segments(bookings_df),
        "status",
        "ticket_number",
        "is_live",
        "booking_created_at",
    )
    assert states == [("XX", None, False, created_at)]


def test_revenue_counts_latest_price_once_per_booking(spark):
    booking = {
        "source_system": "Vueling",
        "currency": "USD",
        "booking_created_at": datetime(2025, 7, 3),
    }
    latest = booking | {"row_id": 9, "price_total": 90.005}
    bookings_df = make_bookings_df(
        spark,
        booking | {"price_total": 500.0},
        latest,
        latest,
        latest | {"origin": "CCC"},
    )
    rates_df = monthly_fx_rates(
        stage_fx_rates(make_landed_df(spark, FX_QUOTES, make_fx_quote("USD", 0.5)))
    )
    revenue = values(
        pricing.booking_revenue(bookings_df, rates_df),
        "booking_month",
        "price_total",
        "total_eur",
    )
    assert revenue == [(date(2025, 7, 1), Decimal("90.01"), Decimal("45.01"))]
    allocations = values(
        pricing.route_revenue_allocation(bookings_df, rates_df),
        "origin",
        "seats",
        "revenue_eur",
    )
    assert allocations == [("AAA", 1, 22.505), ("CCC", 1, 22.505)]
