"""Revenue recognition: assign each renewal to a month and normalize its charge to a monthly amount."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.dates import (
    date_in_zone,
    valid_timezone_or_null,
    truncate_to_month,
)
from fareloom.functions.money import billing_period, monthly_amount
from fareloom.operators.revenue.fx import with_monthly_fx
from fareloom.operators.revenue.staging import CLIENT_COLUMNS, deduplicate_events

# Source columns for the recognition date, in order of precedence.
RECOGNITION_DATE_COLUMNS = ("quota_from_date", "paid_from_date", "invoice_date")

_RENEWAL_COLUMNS = (
    "row_id",
    "client_code",
    "client_name",
    "reporting_currency",
    "reporting_timezone",
    "subscription_id",
    "invoice_id",
    "base_product",
)
_AMOUNT_COLUMNS = ("currency_native", "amount_native", "mrr_native")
_CONVERSION_COLUMNS = (
    "mrr_eur",
    "mrr_reporting_currency",
    "eur_per_unit_native",
    "eur_per_unit_reporting",
)

RECOGNITION_COLUMNS = (
    *_RENEWAL_COLUMNS,
    "hub",
    "event_ts_utc",
    "recognition_date",
    "recognition_month",
    "billing_period",
    *_AMOUNT_COLUMNS,
)
FACT_COLUMNS = (
    *_RENEWAL_COLUMNS,
    "billing_period",
    "recognition_month",
    *_AMOUNT_COLUMNS,
    *_CONVERSION_COLUMNS,
)

# Staged event columns required to build the fact table.
FACT_INPUT_COLUMNS = (
    *(
        "row_id",
        "client_code",
        "subscription_id",
        "invoice_id",
        "base_product",
        "hub",
        "is_success",
        "event_ts_utc",
    ),
    *(
        "currency_native",
        "amount_native",
        *RECOGNITION_DATE_COLUMNS,
        "quota_to_date",
        "billing_period_hint",
    ),
)


def with_tenant(events: DataFrame, clients: DataFrame) -> DataFrame:
    """Left join tenant settings. Unknown tenants get nulls; duplicate tenant rows duplicate the event."""
    return events.join(clients.select(*CLIENT_COLUMNS), "client_code", "left")


def successful_renewals(events: DataFrame, clients: DataFrame) -> DataFrame:
    """Return successful events with their tenant settings, regardless of event name."""
    return with_tenant(events.filter("is_success"), clients)


def _with_recognition_dates(renewals: DataFrame, local_event_date: Column) -> DataFrame:
    dated_renewals = renewals.withColumn(
        "recognition_date", F.coalesce(*RECOGNITION_DATE_COLUMNS, local_event_date)
    )
    return dated_renewals.withColumn(
        "recognition_month", truncate_to_month("recognition_date")
    )


def with_recognition_month(renewals: DataFrame) -> DataFrame:
    """Add the recognition date and month from the first non-null source date, or else the tenant's local event date."""
    return _with_recognition_dates(
        renewals, date_in_zone(F.col("event_ts_utc"), F.col("reporting_timezone"))
    )


def with_billing_period(renewals: DataFrame) -> DataFrame:
    """Classify a renewal as MONTHLY, QUARTERLY or ANNUAL."""
    period = billing_period(
        F.col("billing_period_hint"), F.col("quota_from_date"), F.col("quota_to_date")
    )
    return renewals.withColumn("billing_period", period)


def with_monthly_amount(renewals: DataFrame) -> DataFrame:
    """Add ``mrr_native``, the charge divided by the number of months in its billing period."""
    return renewals.withColumn(
        "mrr_native", monthly_amount(F.col("amount_native"), F.col("billing_period"))
    )


def recognize_revenue(events_with_tenant: DataFrame) -> DataFrame:
    """Add recognition dates, billing period and monthly amount to events joined with tenant settings."""
    dated_events = with_recognition_month(events_with_tenant)
    return (
        dated_events.transform(with_billing_period)
        .transform(with_monthly_amount)
        .select(*RECOGNITION_COLUMNS)
    )


def recognized_renewals(events: DataFrame, clients: DataFrame) -> DataFrame:
    """Return each successful renewal with its tenant, recognition month, billing period and monthly amount."""
    return recognize_revenue(successful_renewals(events, clients))


def mrr_fact(
    events: DataFrame, clients: DataFrame, monthly_rates: DataFrame
) -> DataFrame:
    """Build the revenue fact table: each successful renewal's MRR in native currency, euros and reporting currency.

    A multi-month charge appears once, in its recognition month. Redelivered events are not deduplicated;
    use ``charges`` to count each payment once.
    """
    return with_monthly_fx(recognized_renewals(events, clients), monthly_rates).select(
        *FACT_COLUMNS
    )


def charges(events: DataFrame, clients: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated successful payments that have a subscription key, currency, amount and recognition month.

    If a tenant has multiple time zones configured, the earliest local event date is used.
    """
    required_columns = (
        "client_code",
        "subscription_id",
        "currency_native",
        "amount_native",
    )
    input_columns = (
        "is_success",
        *required_columns,
        *RECOGNITION_DATE_COLUMNS,
        "quota_to_date",
        "billing_period_hint",
        *extra_columns,
    )
    payments = (
        deduplicate_events(events, *input_columns)
        .filter("is_success")
        .dropna(subset=list(required_columns))
    )
    tenant_timezones = clients.groupBy("client_code").agg(
        F.collect_set(valid_timezone_or_null(F.col("reporting_timezone"))).alias(
            "zones"
        )
    )
    local_date = F.array_min(
        F.transform("zones", lambda zone: date_in_zone(F.col("event_ts_utc"), zone))
    )
    derived_columns = ("recognition_month", "billing_period", "mrr_native")
    return (
        _with_recognition_dates(
            payments.join(tenant_timezones, "client_code", "left"), local_date
        )
        .dropna(subset="recognition_month")
        .transform(with_billing_period)
        .transform(with_monthly_amount)
        .select(
            "row_id",
            "event_ts_utc",
            *required_columns,
            *derived_columns,
            *extra_columns
        )
    )
