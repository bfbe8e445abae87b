"""Monthly revenue reports built on the revenue fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.operators.revenue.fx import with_monthly_fx
from fareloom.operators.revenue.recognition import recognize_revenue, with_tenant

ROLLUP_LEVELS = ("recognition_month", "client_code", "billing_period", "base_product")


def consolidated_monthly_mrr(fact: DataFrame) -> DataFrame:
    """Build the internal report of monthly MRR in euros across all tenants."""
    return fact.groupBy("recognition_month").agg(F.sum("mrr_eur").alias("mrr_eur"))


def tenant_monthly_mrr(fact: DataFrame) -> DataFrame:
    """Build the tenant-facing report of monthly MRR in each tenant's reporting currency."""
    by_tenant_month = fact.groupBy(
        "client_code", "client_name", "reporting_currency", "recognition_month"
    )
    return by_tenant_month.agg(
        F.sum("mrr_reporting_currency").alias("mrr_reporting_currency")
    )


def at_risk_mrr(
    events: DataFrame, clients: DataFrame, monthly_rates: DataFrame
) -> DataFrame:
    """Aggregate at-risk MRR by tenant and month, valuing every failed attempt as if it had succeeded."""
    failures = recognize_revenue(
        with_tenant(events.filter(~F.col("is_success")), clients)
    )
    return (
        with_monthly_fx(failures, monthly_rates)
        .groupBy("client_code", "reporting_currency", "recognition_month")
        .agg(
            F.count("*").alias("failed_events"),
            F.count_distinct("subscription_id").alias("subscriptions"),
            F.sum("mrr_eur").alias("at_risk_eur"),
            F.sum("mrr_reporting_currency").alias("at_risk_reporting_currency"),
        )
    )


def mrr_rollup(fact: DataFrame) -> DataFrame:
    """Roll up monthly MRR at four levels of detail: total (0), tenant (1), billing period (2) and plan (3)."""
    grouping_sets = [ROLLUP_LEVELS[: depth + 1] for depth in range(len(ROLLUP_LEVELS))]
    totals = fact.groupingSets(grouping_sets, *ROLLUP_LEVELS).agg(
        (len(grouping_sets) - 1 - F.bit_count(F.grouping_id())).alias("detail_level"),
        F.count("*").alias("fact_rows"),
        F.count_distinct("client_code", "subscription_id").alias("subscriptions"),
        F.sum("mrr_eur").alias("mrr_eur"),
    )
    return totals.select(
        "detail_level", *ROLLUP_LEVELS, "fact_rows", "subscriptions", "mrr_eur"
    )
