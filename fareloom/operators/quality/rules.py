"""Declarative data quality rules. Extend ``WAREHOUSE_RULES`` or pass custom rules to any check."""

from dataclasses import dataclass

from fareloom.functions.money import PERIOD_MONTHS

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"


@dataclass(frozen=True)
class Rule:
    """A data quality check on a single column of a model."""

    model: str
    column: str
    check: str
    values: tuple = ()

    def __post_init__(self) -> None:
        if self.check not in (NOT_NULL, UNIQUE, ACCEPTED_VALUES):
            raise ValueError(f"unknown check {self.check!r}")


def not_null(model: str, *columns: str) -> list[Rule]:
    """Create a not-null rule for each column. Empty strings do not count as null."""
    return [Rule(model, column, NOT_NULL) for column in columns]


def unique(model: str, column: str) -> Rule:
    """Create a rule requiring the column's non-null values to be unique."""
    return Rule(model, column, UNIQUE)


def accepted_values(model: str, column: str, *values: object) -> Rule:
    """Create a rule requiring every non-null value to exactly match one of ``values``."""
    return Rule(model, column, ACCEPTED_VALUES, values)


# Supported tenant reporting currencies, and the event names emitted by the billing system.
REPORTING_CURRENCIES = ("EUR", "USD", "GBP", "MXN", "SAR")
EVENT_NAMES = ("SubscriptionRenewedEvent", "SubscriptionRenewalFailedEvent")

WAREHOUSE_RULES = (
    *not_null("stg_bookings", "booking_id", "passenger_name", "origin", "destination"),
    *not_null("stg_bookings", "flight_number", "departure_date", "source_system"),
    *not_null("stg_clients", "client_code", "reporting_timezone", "reporting_currency"),
    unique("stg_clients", "client_code"),
    accepted_values("stg_clients", "reporting_currency", *REPORTING_CURRENCIES),
    *not_null("stg_fx_rates", "rate_date", "currency", "eur_per_unit"),
    *not_null("stg_fx_rates_monthly", "fx_month", "currency", "eur_per_unit"),
    *not_null(
        "stg_subscription_events",
        "event_id",
        "is_success",
        "client_code",
        "subscription_id",
    ),
    *not_null(
        "stg_subscription_events", "currency_native", "amount_native", "event_ts_utc"
    ),
    unique("stg_subscription_events", "event_id"),
    accepted_values("stg_subscription_events", "event_name", *EVENT_NAMES),
    *not_null("dim_bookings", "booking_sk", "booking_id", "source_system"),
    unique("dim_bookings", "booking_sk"),
    *not_null("dim_client", "client_code", "reporting_timezone", "reporting_currency"),
    unique("dim_client", "client_code"),
    *not_null(
        "fct_mrr_alloc",
        "client_code",
        "subscription_id",
        "recognition_month",
        "billing_period",
    ),
    *not_null("fct_mrr_alloc", "currency_native", "mrr_native", "mrr_eur"),
    accepted_values("fct_mrr_alloc", "billing_period", *PERIOD_MONTHS),
    *not_null("mart_customer__mrr_monthly", "client_code", "recognition_month"),
    *not_null("mart_internal__mrr_monthly_eur", "recognition_month"),
)
