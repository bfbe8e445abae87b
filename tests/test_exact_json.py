"""Tests that JSON feeds preserve numeric literals and require exactly one complete value. All records are synthetic."""

import json
from decimal import Decimal

import pytest

from fareloom.plans import intake
from fareloom.sources.feeds import CATALOGS, FX_QUOTES, RENEWALS, TENANTS, VUELING
from tests.support.feeds import make_landed_df, values, make_vueling_booking


def stage_records(spark, feed, *payloads):
    return intake.staged_rows(
        feed, intake.screen(feed, make_landed_df(spark, feed, *payloads))
    )


@pytest.mark.parametrize(
    "feed",
    [RENEWALS, TENANTS, FX_QUOTES, CATALOGS, VUELING],
    ids=lambda feed: feed.name,
)
def test_trailing_content_is_rejected_as_bad_json(spark, feed):
    valid_json = "[]" if feed is VUELING else "{}"
    payloads = [
        valid_json + suffix
        for suffix in (" ", ',"x":1', f",{valid_json}", '],"x":[1', ',{"_seal":"1"}]}')
    ]
    assert values(
        intake.screen(feed, make_landed_df(spark, feed, *payloads)), "reason"
    ) == [None, *["BAD_JSON"] * 4]


def test_amounts_and_rates_are_rounded_once_from_full_precision(spark):
    expected_amounts = {
        "1234567890123456.78": "1234567890123456.78",
        "1.00499999999999999999": "1.00",
        "100.499999999999999999e-2": "1.00",
    }
    events_df = stage_records(
        spark, RENEWALS, *(f'{{"amount": {literal}}}' for literal in expected_amounts)
    )
    assert values(events_df, "amount_native") == list(
        map(Decimal, expected_amounts.values())
    )
    rates_df = stage_records(
        spark,
        FX_QUOTES,
        '{"date": "2025-07-31", "eur_per_unit": 0.12345649999999999999}',
    )
    assert values(rates_df, "eur_per_unit") == [Decimal("0.123456")]


def test_numeric_literals_in_string_fields_are_preserved(spark):
    assert values(
        stage_records(spark, RENEWALS, '{"eventId": 12345678.50}'), "event_id"
    ) == ["12345678.50"]
    assert values(
        stage_records(spark, TENANTS, '{"clientCode": 1e2, "client_name": 7}'),
        "client_code",
        "client_name",
    ) == [("1e2", "7")]
    document = json.dumps([make_vueling_booking("X")]).replace(
        '"X"', '"first", "booking_reference": 12345678.50'
    )
    assert values(
        stage_records(spark, VUELING, document), "booking_reference", "price_total"
    ) == [("12345678.50", 45.99)]
