"""Tests for revenue recognition, FX conversion and subscription rules, on inputs small enough to verify by hand."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from fareloom.operators.quality import anomalies
from fareloom.operators.revenue import (
    billing,
    coverage,
    fx,
    payments,
    recognition,
    retention,
    staging,
)
from fareloom.sources.feeds import FX_QUOTES, RENEWALS, TENANTS
from fareloom.sources.scratch import materialize
from tests.support.feeds import (
    MISSING,
    make_event,
    make_fx_quote,
    make_landed_df,
    make_tenant,
    values,
)


@pytest.fixture
def events(spark):
    return lambda *lines, **options: staging.stage_events(
        make_landed_df(spark, RENEWALS, *lines), **options
    )


@pytest.fixture
def clients(spark):
    return lambda *lines: staging.stage_clients(
        make_landed_df(spark, TENANTS, *(lines or [make_tenant()]))
    )


@pytest.fixture
def rates(spark):
    return lambda *lines: staging.stage_fx_rates(
        make_landed_df(spark, FX_QUOTES, *lines)
    )


def test_amounts_preserve_cents_unless_scale_is_overridden(events):
    assert values(events(make_event(amount="49.50")), "amount_native") == [
        Decimal("49.50")
    ]
    assert values(
        events(make_event(amount="49.50"), amount_scale=0), "amount_native"
    ) == [50]


def test_is_success_depends_only_on_success_flag(events, clients):
    staged_df = events(
        *(
            make_event(success=flag, event="Other")
            for flag in ["TRUE", True, "1", MISSING]
        )
    )
    assert values(staged_df, "is_success") == [True, True, False, None]
    assert values(recognition.successful_renewals(staged_df, clients()), "row_id") == [
        1,
        2,
    ]


def test_billing_period_is_inferred_from_quota_length_without_valid_hint(
    events, clients
):
    period_by_days = {
        79: "MONTHLY",
        80: "QUARTERLY",
        100: "QUARTERLY",
        101: "MONTHLY",
        359: "MONTHLY",
        360: "ANNUAL",
    }
    period_by_days |= {370: "ANNUAL", 371: "MONTHLY", -90: "MONTHLY"}
    unhinted = [
        make_event(quotaToDate=str(date(2025, 7, 1) + timedelta(days)))
        for days in period_by_days
    ]
    hinted = [
        make_event(quotaToDate="2025-09-29", billingPeriod=hint)
        for hint in ["annual", "WEEKLY", " ANNUAL"]
    ]
    renewals_df = recognition.recognized_renewals(
        events(*unhinted, *hinted, make_event(quotaToDate=None)), clients()
    )
    assert values(renewals_df, "billing_period") == [
        *period_by_days.values(),
        "ANNUAL",
        "QUARTERLY",
        "QUARTERLY",
        "MONTHLY",
    ]


def test_recognition_month_uses_tenant_timezone_only_when_dates_are_missing(
    events, clients
):
    undated_fields = {
        "quotaFromDate": MISSING,
        "eventDateTime": "01/Jul/2025:05:00:00 +0000",
    }
    staged_df = events(
        *(
            make_event(clientCode=code, **undated_fields)
            for code in ["MX", "SA", "UNKNOWN"]
        ),
        make_event(invoiceDate="2025-03-09", **undated_fields),
        make_event(
            invoiceDate="2025-03-09", paidFromDate="2025-04-02", **undated_fields
        ),
    )
    renewals_df = recognition.recognized_renewals(
        staged_df,
        clients(
            make_tenant("MX", "America/Mexico_City"), make_tenant("SA", "Asia/Riyadh")
        ),
    )
    assert [
        month and month.month for month in values(renewals_df, "recognition_month")
    ] == [6, 7, None, 3, 4]


def test_mrr_fact_keeps_duplicates_but_charges_are_deduplicated(events, clients, rates):
    annual_event = make_event(amount="1200", billingPeriod="ANNUAL")
    staged_df = events(annual_event, annual_event)
    duplicate_tenants_df = clients(make_tenant(), make_tenant())
    assert (
        values(
            recognition.mrr_fact(
                staged_df, duplicate_tenants_df, fx.monthly_fx_rates(rates())
            ),
            "mrr_native",
        )
        == [100] * 4
    )
    assert values(
        recognition.charges(staged_df, duplicate_tenants_df), "mrr_native"
    ) == [100]


def test_monthly_fx_rate_is_highest_quote_on_latest_day_even_if_null(rates):
    quotes = [
        make_fx_quote("USD", 0.99, "2025-07-30"),
        make_fx_quote("USD", 0.91),
        make_fx_quote("USD", 0.92),
        make_fx_quote("USD", None),
    ]
    monthly_rates_df = fx.monthly_fx_rates(
        rates(
            *quotes,
            make_fx_quote("GBP", 1.2, "2025-07-30"),
            make_fx_quote("GBP", None),
            make_fx_quote("JPY", 1, None),
        )
    )
    assert values(monthly_rates_df, "currency", "eur_per_unit") == [
        ("GBP", None),
        ("USD", Decimal("0.92")),
    ]


def test_fx_conversion_requires_source_and_target_rates_even_for_eur(
    events, clients, rates
):
    staged_df = events(
        make_event(), make_event(currency="EUR"), make_event(clientCode="BB")
    )
    monthly_rates_df = fx.monthly_fx_rates(
        rates(
            make_fx_quote("USD", 0.93),
            make_fx_quote("GBP", 1.17),
            make_fx_quote("JPY", 0),
        )
    )
    fact_df = recognition.mrr_fact(
        staged_df,
        clients(make_tenant(currency="GBP"), make_tenant("BB", currency="JPY")),
        monthly_rates_df,
    )
    assert values(fact_df, "mrr_eur", "mrr_reporting_currency") == [
        (93, Decimal("79.487179")),
        (None, None),
        (93, None),
    ]


def test_daily_fx_uses_backward_as_of_join_with_unbounded_lookback(
    events, clients, rates
):
    days = ["2025-01-09", "2025-01-10", "2025-06-30", "2025-07-01", "2090-01-01"]
    renewals_df = recognition.recognized_renewals(
        events(*(make_event(quotaFromDate=day) for day in days)), clients()
    )
    quotes_df = rates(
        make_fx_quote("USD", 1, "2025-01-10"),
        make_fx_quote("USD", None, "2025-06-29"),
        make_fx_quote("USD", 2, "2025-07-01"),
    )
    assert values(fx.with_daily_fx(renewals_df, quotes_df), "mrr_eur") == [
        None,
        100,
        100,
        200,
        200,
    ]


def test_deduplication_keeps_earliest_record_and_all_rows_with_null_id(events):
    earliest_event = make_event(amount="1", eventDateTime="09/Jul/2025:12:00:00 +0100")
    staged_df = events(
        make_event(eventDateTime=None),
        make_event(),
        earliest_event,
        make_event(eventId=None),
        make_event(eventId=None),
    )
    assert values(staging.deduplicate_events(staged_df), "row_id", "deliveries") == [
        (3, 3),
        (4, 1),
        (5, 1),
    ]
    assert values(anomalies.event_conflicts(staged_df), "deliveries", "fields") == [
        (3, "amount_native,event_ts_utc")
    ]


def test_misplaced_decimal_in_closing_quote_is_flagged_as_outlier(rates):
    quotes = [
        make_fx_quote("USD", rate, f"2025-07-{day}")
        for day, rate in enumerate([0.09, 0.9, 0.91, 0.9, 9.1], start=27)
    ]
    assert values(
        anomalies.fx_rate_outliers(rates(*quotes)), "row_id", "values_month"
    ) == [(1, False), (5, True)]


@pytest.fixture
def charges(events, clients):
    """Return charges where s1 expands, lapses for a month and reactivates, and s2 churns after one quarter."""
    bills = [
        ("s1", 1, "10", ""),
        ("s1", 2, "15", ""),
        ("s1", 4, "12", ""),
        ("s2", 1, "100", "QUARTERLY"),
    ]
    lines = [
        make_event(
            eventId=None,
            subscriptionId=sub_id,
            quotaFromDate=f"2025-0{month}-15",
            amount=amount,
            billingPeriod=hint,
        )
        for sub_id, month, amount, hint in bills
    ]
    return materialize(recognition.charges(events(*lines), clients()))


def test_mrr_movements_reconcile_opening_and_closing_mrr(charges):
    quarterly_plan_mrr = Decimal("33.333333")
    movements = values(
        retention.mrr_movements(charges),
        "mrr_month",
        "new_mrr",
        "expansion_mrr",
        "reactivated_mrr",
        "churned_mrr",
    )
    assert [row[1:] for row in movements] == [
        (10 + quarterly_plan_mrr, 0, 0, 0),
        (0, 5, 0, 0),
        (0, 0, 0, 15),
        (0, 0, 12, quarterly_plan_mrr),
    ]


def test_reactivation_counts_in_cohort_retention_but_not_survival(charges):
    assert values(
        retention.subscription_survival(charges), "lifetime_months", "survival"
    ) == [(2, 0.5), (3, 0.0)]
    assert values(retention.cohort_retention(charges), "age_months", "active") == [
        (0, 2),
        (1, 2),
        (2, 1),
        (3, 1),
    ]


def test_rounding_remainder_is_recognized_in_final_month(charges):
    balances = [
        balance
        for _, balance in values(
            coverage.deferred_revenue(charges), "revenue_month", "deferred_balance"
        )
    ]
    assert balances == [Decimal("66.666667"), Decimal("33.333334"), 0, 0]


def test_overlaps_are_flagged_as_double_billing_and_adjacent_periods_are_merged(events):
    periods = [
        ("01-01", "06-30"),
        ("06-30", "07-29"),
        ("07-30", "08-28"),
        ("03-01", "03-10"),
        ("08-31", "09-30"),
    ]
    staged_df = events(
        *(
            make_event(
                eventId=None, quotaFromDate=f"2025-{start}", quotaToDate=f"2025-{end}"
            )
            for start, end in periods
        )
    )
    assert values(
        billing.double_billing(staged_df),
        "first_row_id",
        "second_row_id",
        "overlap_days",
    ) == [(1, 2, 1), (1, 4, 10)]
    assert values(
        billing.subscription_spells(staged_df), "spell_start", "renewals", "lapse_days"
    ) == [
        (date(2025, 1, 1), 4, None),
        (date(2025, 8, 31), 1, 2),
    ]


def test_invoice_recovery_requires_success_after_first_failure(events):
    outcomes = ["true", "false", "false", "true", "false", "true"]
    lines = [
        make_event(
            eventId=None,
            success=outcome,
            eventDateTime=f"0{day}/Jul/2025:00:00:00 +0000",
        )
        for day, outcome in enumerate(outcomes, start=1)
    ]
    recovery = values(
        billing.invoice_recovery(events(*lines)),
        "failed_attempts",
        "recovered_at",
        "seconds_to_recover",
    )
    assert recovery == [(2, datetime(2025, 7, 4), 2 * 86400)]


def test_outage_detection_counts_distinct_failed_invoices_not_retries(events):
    def make_attempt(day, invoice_id, success):
        return make_event(
            invoiceId=invoice_id,
            success=success,
            eventDateTime=f"0{day}/Jul/2025:09:00:00 +0000",
        )

    successful_attempts = [make_attempt(1, f"paid-{i}", "true") for i in range(93)]
    retry_attempts = [make_attempt(2, "one card", "false")] * 30
    outage_attempts = [make_attempt(3, f"refused-{i}", "false") for i in range(6)]
    outages_df = payments.gateway_outages(
        events(*successful_attempts, *retry_attempts, *outage_attempts)
    )
    assert values(outages_df, "day", "failures", "usual_failure_rate") == [
        (date(2025, 7, 3), 6, 0.07)
    ]
