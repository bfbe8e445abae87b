"""Revenue models, monthly reports and subscription analytics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fareloom.operators.revenue import (
    billing,
    coverage,
    estimates,
    fx,
    payments,
    recognition,
    reports,
    retention,
)
from fareloom.operators.revenue.staging import EVENT_COLUMNS, deduplicate_events
from fareloom.plans import models
from fareloom.plans.build import build_revenue
from fareloom.plans.revenue_ledger import RevenueLedger, compare_reports
from fareloom.queries import inputs
from fareloom.sources.feeds import REVENUE_FEEDS
from fareloom.sources.scratch import new_scratch_path
from fareloom.sources.warehouse import ANALYTICS, Warehouse


def mrr_build(spark: SparkSession, store: str) -> DataFrame:
    """Run the revenue job on landed files and return consolidated MRR in euros per month."""
    landing_root = inputs.create_landing_root(spark, store, REVENUE_FEEDS)
    return build_revenue(
        spark, landing_root, new_scratch_path(spark, "warehouse")
    ).models["mart_internal__mrr_monthly_eur"]


def stg_clients(spark: SparkSession, store: str) -> DataFrame:
    """Write each tenant's reporting settings and publish them as ``dim_client``."""
    warehouse = Warehouse.temporary(spark)
    return warehouse.publish_view(
        "dim_client", models.write_clients(warehouse, inputs.clients(spark, store))
    )


def stg_fx_rates(spark: SparkSession, store: str) -> DataFrame:
    """Write daily exchange rates to a typed staging table."""
    return models.write_daily_rates(
        Warehouse.temporary(spark), inputs.daily_rates(spark, store)
    )


def stg_fx_rates_monthly(spark: SparkSession, store: str) -> DataFrame:
    """Write the latest exchange rate for each currency and month."""
    return models.write_monthly_rates(
        Warehouse.temporary(spark), inputs.daily_rates(spark, store)
    )


def stg_subscription_events(spark: SparkSession, store: str) -> DataFrame:
    """Write renewal events to a typed staging table with UTC timestamps."""
    return models.write_events(
        Warehouse.temporary(spark), inputs.events(spark, store)
    ).drop(*models.STORAGE_COLUMNS)


def events_deduplicated(spark: SparkSession, store: str) -> DataFrame:
    """Deduplicate events by event ID, keeping the earliest row and adding a delivery count."""
    return deduplicate_events(inputs.events(spark, store).select(*EVENT_COLUMNS))


def renewal_recognition(spark: SparkSession, store: str) -> DataFrame:
    """Return each successful renewal with its tenant, recognition month, billing period and monthly amount."""
    return inputs.renewals(spark, store)


def fct_mrr_alloc(spark: SparkSession, store: str) -> DataFrame:
    """Publish the MRR fact: each renewal's monthly amount in native currency, euros and reporting currency."""
    return Warehouse.temporary(spark).publish_view(
        "fct_mrr_alloc", inputs.fact(spark, store)
    )


def tenant_mrr_report(spark: SparkSession, store: str) -> DataFrame:
    """Publish each tenant's MRR per month in its own reporting currency."""
    report = reports.tenant_monthly_mrr(inputs.fact(spark, store))
    return Warehouse.temporary(spark).publish_view("mart_customer__mrr_monthly", report)


def at_risk_mrr(spark: SparkSession, store: str) -> DataFrame:
    """Calculate MRR at risk from failed renewals, by tenant and month."""
    events = inputs.events(spark, store)
    clients = inputs.clients(spark, store)
    return reports.at_risk_mrr(events, clients, inputs.monthly_rates(spark, store))


def mrr_rollup(spark: SparkSession, store: str) -> DataFrame:
    """Roll up monthly MRR at the total, tenant, billing period and plan levels."""
    return reports.mrr_rollup(inputs.fact(spark, store))


def mrr_daily_fx(spark: SparkSession, store: str) -> DataFrame:
    """Convert each renewal using the daily exchange rates as of its recognition date."""
    return fx.with_daily_fx(
        inputs.renewals(spark, store), inputs.daily_rates(spark, store)
    ).select(
        "row_id",
        "client_code",
        "reporting_currency",
        "currency_native",
        "recognition_date",
        "mrr_native",
        "rate_date",
        "eur_per_unit_native",
        "eur_per_unit_reporting",
        "mrr_eur",
        "mrr_reporting_currency",
    )


def mrr_late_restatement(
    spark: SparkSession, store: str, cutoff: date = inputs.HALF_YEAR_CLOSE
) -> DataFrame:
    """Report monthly revenue as of the cutoff, merge late-arriving events and rates, and compare the snapshots."""
    ledger = RevenueLedger(Warehouse.temporary(spark))
    before_cutoff = inputs.landed_before(cutoff)
    events = inputs.events(spark, store)
    clients = inputs.clients(spark, store)
    rates = inputs.daily_rates(spark, store)
    snapshots = []
    for batch_id, in_batch in (
        (f"before-{cutoff}", before_cutoff),
        (f"since-{cutoff}", ~before_cutoff),
    ):
        ledger.merge(
            recognition.recognized_renewals(events.filter(in_batch), clients),
            rates.filter(in_batch),
            batch_id,
        )
        snapshots.append(ledger.table.read())
    return compare_reports(*snapshots)


def subscription_months(spark: SparkSession, store: str) -> DataFrame:
    """Allocate each charge across the months it covers and return MRR per subscription and month."""
    return coverage.subscription_months(inputs.charges(spark, store))


def mrr_constant_currency(
    spark: SparkSession, store: str, base_month: date = date(2024, 1, 1)
) -> DataFrame:
    """Calculate monthly MRR at current and base-month rates to separate growth from FX effects."""
    return coverage.constant_currency_mrr(
        inputs.charges(spark, store), inputs.monthly_rates(spark, store), base_month
    )


def deferred_revenue(spark: SparkSession, store: str) -> DataFrame:
    """Calculate billed, earned and deferred revenue per tenant, currency and month."""
    return coverage.deferred_revenue(
        recognition.charges(inputs.events(spark, store), inputs.clients(spark, store))
    )


def mrr_trend_forecast(spark: SparkSession, store: str) -> DataFrame:
    """Forecast each tenant's MRR three months ahead from its trailing twelve months."""
    return coverage.mrr_trend_forecast(inputs.charges(spark, store))


def subscription_churn(spark: SparkSession, store: str) -> DataFrame:
    """Report subscription and revenue churn (coverage ending without a renewal), by tenant and month."""
    return retention.subscription_churn(
        inputs.charges(spark, store), inputs.monthly_rates(spark, store)
    )


def mrr_movements(spark: SparkSession, store: str) -> DataFrame:
    """Break down monthly MRR changes into new, reactivation, expansion, contraction and churn."""
    return retention.mrr_movements(inputs.charges(spark, store))


def cohort_retention(spark: SparkSession, store: str) -> DataFrame:
    """Calculate retained subscriptions and net revenue retention by starting cohort and month."""
    return retention.cohort_retention(inputs.charges(spark, store))


def subscription_survival(spark: SparkSession, store: str) -> DataFrame:
    """Estimate subscription survival per tenant, treating active subscriptions as right-censored."""
    return retention.subscription_survival(inputs.charges(spark, store))


def double_billing(spark: SparkSession, store: str) -> DataFrame:
    """Find pairs of charges with overlapping coverage for the same subscription."""
    return billing.double_billing(inputs.events(spark, store))


def invoice_recovery(spark: SparkSession, store: str) -> DataFrame:
    """Report whether and when retries recovered each invoice with a failed payment."""
    return billing.invoice_recovery(inputs.events(spark, store))


def gateway_outages(spark: SparkSession, store: str) -> DataFrame:
    """Detect days when widespread payment failures for a tenant indicate a gateway outage rather than card issues."""
    return payments.gateway_outages(inputs.events(spark, store))


def subscription_spells(spark: SparkSession, store: str) -> DataFrame:
    """Return contiguous periods of paid coverage and the gaps between them."""
    return billing.subscription_spells(inputs.events(spark, store))


def paying_subscriptions_approx(spark: SparkSession, store: str) -> DataFrame:
    """Write one sketch per tenant and month, then estimate monthly and yearly distinct payer counts from them."""
    sketches = estimates.payer_sketches(inputs.renewals(spark, store))
    stored_sketches = Warehouse.temporary(spark).write_table(
        ANALYTICS, "payer_summaries", sketches
    )
    return estimates.paying_subscriptions(stored_sketches)


def charge_quantiles_approx(spark: SparkSession, store: str) -> DataFrame:
    """Calculate approximate percentiles of monthly revenue per renewal, by tenant and billing period."""
    return estimates.charge_quantiles(inputs.fact(spark, store))
