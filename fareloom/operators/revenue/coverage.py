"""Allocation of charges to the months they cover, and the resulting revenue schedules.

These functions take the output of ``recognition.charges``. Those that stop at the last observed
month scan it twice, so materialize it first.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareloom.functions.dates import month_index
from fareloom.functions.money import (
    NATIVE_TOTAL_TYPE,
    months_in_period,
    sum_or_zero,
    total_to_eur,
)
from fareloom.operators.revenue.fx import with_monthly_rate

SUBSCRIPTION_KEY = ("client_code", "subscription_id")
SERIES_KEY = (*SUBSCRIPTION_KEY, "currency_native")
TENANT_CURRENCY_KEY = ("client_code", "currency_native")

# Forecasts below half a cent are reported as zero.
FORECAST_FLOOR = 0.005


def last_observed_month(charges: DataFrame) -> Column:
    """Return the latest recognition month, which ends the observation period, as a scalar subquery."""
    return charges.select(F.max("recognition_month")).scalar()


def with_covered_months(charges: DataFrame) -> DataFrame:
    """Explode each charge into one row per covered ``mrr_month``, numbered from 1 in ``months_in_force``."""
    exploded = charges.withColumn(
        "months_in_force",
        F.explode(F.sequence(F.lit(1), months_in_period(F.col("billing_period")))),
    )
    return exploded.withColumn(
        "mrr_month", F.add_months("recognition_month", F.col("months_in_force") - 1)
    )


def with_observed_months(charges: DataFrame) -> DataFrame:
    """Apply ``with_covered_months`` and drop rows after the last observed month."""
    return with_covered_months(charges).filter(
        F.col("mrr_month") <= last_observed_month(charges)
    )


def _monthly_totals(charges: DataFrame, keys: Sequence[str]) -> DataFrame:
    by_month = with_observed_months(charges).groupBy(*keys, "mrr_month")
    return by_month.agg(
        F.count("*").alias("charges"),
        F.sum("mrr_native").cast(NATIVE_TOTAL_TYPE).alias("mrr_native"),
    )


def subscription_months(charges: DataFrame) -> DataFrame:
    """Aggregate MRR by subscription, currency and covered month, through the last observed month."""
    return _monthly_totals(charges, SERIES_KEY)


def constant_currency_mrr(
    charges: DataFrame, monthly_rates: DataFrame, base_month: date
) -> DataFrame:
    """Convert monthly MRR to euros at actual and base-month rates, and report the difference as the FX effect."""
    totals = _monthly_totals(charges, TENANT_CURRENCY_KEY).withColumn(
        "base_month", F.lit(base_month)
    )
    totals_with_rates = with_monthly_rate(
        totals, monthly_rates, "currency_native", "mrr_month", "rate"
    )
    totals_with_rates = with_monthly_rate(
        totals_with_rates, monthly_rates, "currency_native", "base_month", "base_rate"
    )
    actual_mrr = total_to_eur(F.col("mrr_native"), F.col("rate")).cast("decimal(28,2)")
    constant_mrr = total_to_eur(F.col("mrr_native"), F.col("base_rate")).cast(
        "decimal(28,2)"
    )
    return totals_with_rates.select(
        *TENANT_CURRENCY_KEY,
        "mrr_month",
        "mrr_native",
        actual_mrr.alias("mrr_eur"),
        constant_mrr.alias("mrr_eur_constant"),
        (actual_mrr - constant_mrr).cast("decimal(28,2)").alias("fx_effect_eur"),
    )


def deferred_revenue(charges: DataFrame) -> DataFrame:
    """Compute billed, earned and deferred revenue per tenant, currency and month, including future months.

    The rounding remainder is recognized in a charge's final month, so every balance ends at exactly zero.
    """
    month_number = F.col("months_in_force")
    period_months = months_in_period(F.col("billing_period"))
    remainder = F.col("amount_native") - F.col("mrr_native") * (period_months - 1)
    schedule = (
        with_covered_months(charges)
        .groupBy(*TENANT_CURRENCY_KEY, F.col("mrr_month").alias("revenue_month"))
        .agg(
            sum_or_zero(F.when(month_number == 1, F.col("amount_native"))).alias(
                "billed"
            ),
            sum_or_zero(
                F.when(month_number == period_months, remainder).otherwise(
                    F.col("mrr_native")
                )
            ).alias("earned"),
        )
    )
    cumulative_window = Window.partitionBy(*TENANT_CURRENCY_KEY).orderBy(
        "revenue_month"
    )
    return schedule.withColumn(
        "deferred_balance",
        F.sum(F.col("billed") - F.col("earned")).over(cumulative_window),
    )


def mrr_trend_forecast(
    charges: DataFrame, history_months: int = 12, horizon_months: int = 3
) -> DataFrame:
    """Forecast MRR per tenant and currency from a least-squares linear fit of recent months.

    Months without revenue count as zero. With time centered on the midpoint of the history, they
    contribute nothing to either regression sum, so missing months do not need to be filled.
    """
    midpoint = (history_months - 1) / 2
    sum_squared_offsets = sum(
        (index - midpoint) ** 2 for index in range(history_months)
    )
    age_months = month_index("last_month") - month_index("mrr_month")
    doubled_offset = history_months - 1 - 2 * age_months
    coefficients = (
        _monthly_totals(charges, TENANT_CURRENCY_KEY)
        .withColumn("last_month", last_observed_month(charges))
        .filter(age_months < history_months)
        .groupBy(*TENANT_CURRENCY_KEY, "last_month")
        .agg(
            (F.sum("mrr_native").cast("double") / history_months).alias("mean"),
            (
                F.sum(F.col("mrr_native") * doubled_offset).cast("double")
                / (2 * sum_squared_offsets)
            ).alias("slope"),
        )
    )
    forecast = F.col("mean") + F.col("slope") * (midpoint + F.col("ahead"))
    return coefficients.withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_months)))
    ).select(
        *TENANT_CURRENCY_KEY,
        F.add_months("last_month", "ahead").alias("forecast_month"),
        F.when(forecast >= FORECAST_FLOOR, forecast)
        .otherwise(0.0)
        .alias("forecast_mrr"),
    )
