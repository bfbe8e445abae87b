"""Billing periods and exact decimal arithmetic on amounts and exchange rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of months covered by one charge.
PERIOD_MONTHS = {"MONTHLY": 1, "QUARTERLY": 3, "ANNUAL": 12}

# Inclusive ranges of quota duration in days, used to infer the period when there is no valid hint.
QUARTERLY_DAYS = (80, 100)
ANNUAL_DAYS = (360, 370)

NATIVE_TOTAL_TYPE = "decimal(38,6)"
EUR_TOTAL_TYPE = "decimal(38,12)"


def billing_period(hint: Column, quota_from: Column, quota_to: Column) -> Column:
    """Resolve the billing period from the hint, then the quota duration, defaulting to MONTHLY."""
    quota_days = F.datediff(quota_to, quota_from)
    return (
        F.when(hint.isin(*PERIOD_MONTHS), hint)
        .when(quota_days.between(*QUARTERLY_DAYS), "QUARTERLY")
        .when(quota_days.between(*ANNUAL_DAYS), "ANNUAL")
        .otherwise("MONTHLY")
    )


def months_in_period(period: Column) -> Column:
    """Return the length of a billing period in months."""
    return F.coalesce(
        *(F.when(period == name, months) for name, months in PERIOD_MONTHS.items())
    )


def monthly_amount(amount: Column, period: Column) -> Column:
    """Prorate a charge to one month, to six decimal places. Return null on overflow (ten trillion or more)."""
    return (amount / months_in_period(period).cast("decimal(2,0)")).try_cast(
        "decimal(19,6)"
    )


def to_eur(amount: Column, eur_per_unit: Column) -> Column:
    """Convert a single monthly amount to euros without losing precision."""
    return (amount * eur_per_unit).cast(EUR_TOTAL_TYPE)


def total_to_eur(total: Column, eur_per_unit: Column) -> Column:
    """Convert a sum of monthly amounts to euros without losing precision.

    Spark would round the product of such a high-precision decimal to six places. Multiplying the
    integer and fractional parts separately preserves all twelve.
    """
    integer_part = F.floor(total)
    fractional_part = (total - integer_part).cast("decimal(7,6)")
    return (integer_part * eur_per_unit).cast(
        "decimal(37,12)"
    ) + fractional_part * eur_per_unit


def from_eur(amount_eur: Column, eur_per_unit: Column) -> Column:
    """Convert euros to another currency, to six decimal places. Return null unless the rate is positive."""
    return F.try_divide(amount_eur, F.when(eur_per_unit > 0, eur_per_unit)).cast(
        NATIVE_TOTAL_TYPE
    )


def sum_or_zero(amount: Column, data_type: str = NATIVE_TOTAL_TYPE) -> Column:
    """Return the exact sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount).cast(data_type), F.lit(0).cast(data_type))
