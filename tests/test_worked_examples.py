"""Tests that reports match hand-calculated results on a small, fully synthetic dataset."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from fareloom.cli import QUERIES
from tests.support.compare import assert_same_rows
from tests.support.feeds import (
    MISSING,
    amadeus,
    catalog,
    make_event,
    make_plan,
    make_fx_quote,
    sabre,
    make_tenant,
    make_vueling_booking,
    write_store,
)

JAN, FEB, MAY, JUN, JUL = (date(2025, month, 1) for month in (1, 2, 5, 6, 7))
JAN_20 = date(2025, 1, 20)
FEB_3 = date(2025, 2, 3)
FEB_5 = date(2025, 2, 5)
FIRST_VERSION = datetime(2025, 5, 1)
SECOND_VERSION = datetime(2025, 6, 2)


def noon(month, day):
    return datetime(2025, month, day, 12)


def make_payment_attempt(
    ids, success, amount, event_time, period_start, delay_minutes, hub="H1"
):
    """Build a landing record for a USD payment attempt covering 30 days of plan A."""
    keys = dict(
        zip(("eventId", "clientCode", "subscriptionId", "invoiceId"), ids.split())
    )
    period = {
        "quotaFromDate": str(period_start),
        "quotaToDate": str(period_start + timedelta(days=29)),
    }
    payload = make_event(
        **keys,
        **period,
        success=success,
        amount=amount,
        eventDateTime=f"{event_time:%d/%b/%Y:%T} +0000",
        hub=hub,
        baseProduct="A",
    )
    return {
        "payload": payload,
        "sender": keys["clientCode"],
        "landed_at": event_time + timedelta(minutes=delay_minutes),
    }


ON_TIME_QUOTES = [
    make_fx_quote("USD", 0.8, "2024-01-31"),
    make_fx_quote("USD", 0.9, "2025-05-30"),
    make_fx_quote("USD", 0.5, "2025-06-27"),
    make_fx_quote("EUR", 1, "2025-05-30"),
    make_fx_quote("EUR", 1, "2025-06-27"),
]

TABLES = {
    "tenant_lines": [make_tenant("AA"), make_tenant("BB", "Mars/Base", "GBP")],
    # June's closing FX quote arrives late, in August.
    "fx_lines": [
        *({"payload": payload, "landed_at": noon(6, 28)} for payload in ON_TIME_QUOTES),
        make_fx_quote("USD", 0.6, "2025-06-30"),
    ],
    "renewal_lines": [
        make_payment_attempt("e1 AA s1 i1", "true", "100", noon(5, 1), MAY, 60),
        make_payment_attempt("e2 AA s2 i2", "true", "80", noon(5, 2), MAY, 120),
        make_payment_attempt("e3 AA s1 i3", "false", "120", noon(6, 1), JUN, 1),
        make_payment_attempt("e4 AA s1 i3", "true", "120", noon(6, 3), JUN, 2),
        make_payment_attempt(
            "e4 AA s1 i3", "true", "120", noon(6, 3), JUN, 30 * 24 * 60
        ),
        make_payment_attempt("e6 AA s2 i4", "false", "80", noon(6, 3), JUN, 3),
        make_payment_attempt("e7 ZZ s9 i9", "true", "30", noon(7, 1), JUL, 0, hub="H9"),
        {"payload": '{"eventId": "cut', "sender": "AA", "landed_at": noon(6, 5)},
    ],
    "catalog_files": [
        catalog(
            make_plan("A", "USD 100"), make_plan("B", "USD 5"), effective="2025-05-01"
        ),
        catalog(
            make_plan(
                "A", "USD 110", "usd 1", quota={"limit": 12}, prettyName="Pass A"
            ),
            make_plan(MISSING),
            effective="2025-06-02",
            products=[
                {"name": "P1", "category": "BASE", "network": "ALL", "tripType": "RT"}
            ],
        ),
    ],
    "amadeus_lines": [
        amadeus("A1", "ANA"),
        amadeus("A1", "BEA"),
        amadeus("A2", "CY"),
        amadeus("A2", "CY", status="XX"),
    ],
    "sabre_lines": [
        sabre("S1", "DI", status="HL", member="M1"),
        sabre("S2", "DI", day="2025-02-03", member="M1"),
        sabre("S2", "DI", "DOH,JED", "2025-02-05", member="M1"),
    ],
    "vueling_files": [json.dumps([make_vueling_booking("V1", ["Ed", None])])],
}


def make_weekly_windows(client_code, start_month_day, num_windows, attempts, failures):
    """Build expected rows for consecutive 7-day windows with a 1-day slide that contain the same attempts."""
    return [
        (
            client_code,
            datetime(2025, *start_month_day) + timedelta(days=n),
            attempts,
            failures,
            failures / attempts,
        )
        for n in range(num_windows)
    ]


EXPECTED = {
    "at_risk_mrr": [("AA", "EUR", JUN, 2, 2, 120, 120)],
    "subscription_churn": [("AA", JUN, 2, 1, 0.5, 72), ("AA", JUL, 1, 1, 1.0, 72)],
    "mrr_late_restatement": [
        ("AA", MAY, 162, 162, 0, False),
        ("AA", JUN, 60, 144, 1, True),
        ("ZZ", JUL, None, None, 1, False),
    ],
    "mrr_rollup": [
        (
            level,
            month,
            *[client_code, "MONTHLY", "A"][:level],
            *[None] * (3 - level),
            *totals,
        )
        for month, client_code, *totals in [
            (MAY, "AA", 2, 2, 162),
            (JUN, "AA", 2, 1, 144),
            (JUL, "ZZ", 1, 1, None),
        ]
        for level in range(4)
    ],
    "mrr_constant_currency": [
        ("AA", "USD", MAY, 180, 162, 144, 18),
        ("AA", "USD", JUN, 120, 72, 96, -24),
        ("ZZ", "USD", JUL, 30, None, 24, None),
    ],
    # Least-squares fit over 12 months: the month index's squared deviations sum to 143, and August is its mean + 6.5.
    "mrr_trend_forecast": [
        (
            client_code,
            "USD",
            date(2025, 8 + month_offset, 1),
            mean + sum_cross_products / 143 * (6.5 + month_offset),
        )
        for client_code, mean, sum_cross_products in [
            ("AA", 25, 3.5 * 180 + 4.5 * 120),
            ("ZZ", 2.5, 5.5 * 30),
        ]
        for month_offset in range(3)
    ],
    "fx_coverage_gaps": [
        ("NATIVE", "USD", JUL, "NO_QUOTE", 1, 1, 30),
        ("REPORTING", None, JUL, "NO_CURRENCY", 1, 1, None),
    ],
    "renewal_reconciliation": [
        ("AA", MAY, 2, 0, 0, 2, 0, 0, 2, 0, 0),
        ("AA", JUN, 4, 1, 0, 1, 2, 0, 1, 0, 0),
        ("AA", JUL, 1, 0, 1, 0, 0, 0, 1, 0, 72),
        ("ZZ", JUL, 1, 0, 0, 1, 0, 0, 1, 1, 0),
    ],
    "feed_freshness": [
        ("AA", MAY, 2, 0, 3600, 7200, 7200),
        ("AA", JUN, 4, 1, 120, 2_592_000, 2_592_000),
        ("ZZ", JUL, 1, 0, 0, 0, 0),
    ],
    "quality_null_rows": [
        ("fct_mrr_alloc", "mrr_eur", "renewal_lines", 7, 1),
        ("stg_bookings", "passenger_name", "vueling_files", 1, 1),
    ],
    "tenant_config_issues": [
        ("BB", "UNUSABLE_ZONE", 0),
        ("BB", "UNQUOTED_CURRENCY", 0),
        ("ZZ", "NOT_CONFIGURED", 1),
    ],
    "stream_failure_rates": [
        *make_weekly_windows("AA", (4, 25), 1, 1, 0),
        *make_weekly_windows("AA", (4, 26), 6, 2, 0),
        *make_weekly_windows("AA", (5, 2), 1, 1, 0),
        *make_weekly_windows("AA", (5, 26), 2, 1, 1),
        *make_weekly_windows("AA", (5, 28), 5, 3, 2),
        *make_weekly_windows("AA", (6, 2), 2, 2, 1),
        *make_weekly_windows("ZZ", (6, 25), 7, 1, 0),
    ],
    "stream_retry_matches": [
        (3, 4, "AA", "i3", noon(6, 1), noon(6, 3)),
        (3, 5, "AA", "i3", noon(6, 1), noon(6, 3)),
    ],
    "stream_subscription_state": [
        ("AA", "s1", noon(6, 3), date(2025, 6, 30), 0, "PAID"),
        ("AA", "s2", noon(5, 2), date(2025, 5, 30), 1, "AT_RISK"),
        ("ZZ", "s9", noon(7, 1), date(2025, 7, 30), 0, "PAID"),
    ],
    "catalog_change_feed": [
        ("H1", 2, SECOND_VERSION, "A", "PRICE", "USD", "MONTHLY", 100, 110, "CHANGED"),
        ("H1", 2, SECOND_VERSION, "A", "PRICE", "usd", "MONTHLY", None, 1, "ADDED"),
        ("H1", 2, SECOND_VERSION, "A", "QUOTA", None, None, 10, 12, "CHANGED"),
        ("H1", 2, SECOND_VERSION, "B", "PRICE", "USD", "MONTHLY", 5, None, "REMOVED"),
        ("H1", 2, SECOND_VERSION, "B", "QUOTA", None, None, 10, None, "REMOVED"),
    ],
    "catalog_quality_report": [
        ("H1", "hash_not_null", 0, True),
        ("H1", "item_name_not_null", 1, False),
        ("H1", "item_unique", 0, True),
        ("H1", "currency_valid", 1, False),
    ],
    "dim_plan": [
        (
            "H1",
            "A",
            "Pass A",
            True,
            "P1",
            12,
            "BASE",
            "ALL",
            "RT",
            2,
            FIRST_VERSION,
            True,
        ),
        ("H1", "B", None, True, "P1", 10, None, None, None, 1, FIRST_VERSION, False),
    ],
    "renewal_price_audit": [
        (1, "AA", "H1", "A", "USD", 100, 100, 0, "MATCH"),
        (2, "AA", "H1", "A", "USD", 80, 100, -20, "BELOW"),
        (4, "AA", "H1", "A", "USD", 120, 110, 10, "ABOVE"),
        (7, "ZZ", "H9", "A", "USD", 30, None, None, "NO_PRICE"),
    ],
    "price_change_exposure": [
        ("H1", 2, SECOND_VERSION, "A", "USD", "MONTHLY", 100, 110, 1, 10)
    ],
    "route_monthly_trend": [
        ("JED", "DOH", JAN, 3, 1, 0.25, 0, 0),
        ("JED", "DOH", FEB, 1, 0, 0.0, 3, 0),
        ("DOH", "JED", FEB, 1, 0, 0.0, 0, 0),
        ("BCN", "SVQ", JAN, 1, 0, None, 0, 0),
    ],
    "top_routes": [
        ("Amadeus", JAN, 1, "JED", "DOH", 2, 1.0),
        ("Sabre", JAN, 1, "JED", "DOH", 1, 1.0),
        ("Sabre", FEB, 1, "DOH", "JED", 1, 0.5),
        ("Sabre", FEB, 2, "JED", "DOH", 1, 0.5),
        ("Vueling", JAN, 1, "BCN", "SVQ", 1, 1.0),
    ],
    "passenger_mix": [
        *[
            (0, "Amadeus", "ADULT", None, 2, 1),
            (0, "Sabre", None, "ECONOMY", 3, 2),
            (0, "Vueling", "ADULT", None, 1, 1),
        ],
        *[
            (1, "Amadeus", "ADULT", None, 2, 1),
            (1, "Sabre", None, None, 3, 2),
            (1, "Vueling", "ADULT", None, 1, 1),
        ],
        *[
            (2, "Amadeus", None, None, 2, 1),
            (2, "Sabre", None, "ECONOMY", 3, 2),
            (2, "Vueling", None, None, 1, 1),
        ],
        *[
            (3, "Amadeus", None, None, 2, 1),
            (3, "Sabre", None, None, 3, 2),
            (3, "Vueling", None, None, 1, 1),
        ],
        *[(4, None, "ADULT", None, 3, 2), (4, None, None, "ECONOMY", 3, 2)],
        *[(5, None, "ADULT", None, 3, 2), (5, None, None, None, 3, 2)],
        *[(6, None, None, None, 3, 2), (6, None, None, "ECONOMY", 3, 2)],
        (7, None, None, None, 6, 4),
    ],
    "flight_seats_sold": [
        ("ZZ101", JAN_20, "JED", "DOH", 2, 1, 1, 0, 2, 2),
        ("ZZ101", FEB_3, "JED", "DOH", 1, 0, 0, 0, 1, 1),
        ("ZZ101", FEB_5, "DOH", "JED", 1, 0, 0, 0, 1, 1),
        ("ZZ101", JAN_20, "BCN", "SVQ", 0, 0, 0, 1, 1, 1),
    ],
    "booking_curve": [
        ("JED", "DOH", 32, 1, 1, 0.25),
        ("JED", "DOH", 18, 1, 2, 0.5),
        ("JED", "DOH", 10, 2, 4, 1.0),
        ("DOH", "JED", 34, 1, 1, 1.0),
        ("BCN", "SVQ", 15, 1, 1, 1.0),
    ],
    "frequent_flyer_activity": [("M1", 3, 2, JAN_20, FEB_5, "JED", 14)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    store = write_store(tmp_path_factory.mktemp("worked"), **TABLES)
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, store).collect(), QUERIES[name]
            )
            for name in EXPECTED
        }


def _to_int_if_integral(value):
    return int(value) if isinstance(value, Decimal) and value == int(value) else value


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(name, results):
    assert_same_rows(
        (map(_to_int_if_integral, row) for row in results[name].result()),
        EXPECTED[name],
    )
