"""Subscription retention metrics: churn, MRR movements, cohort retention and survival curves.

These functions take the materialized output of ``recognition.charges``. Window functions run on monthly
aggregates, so partition size is bounded by the number of months rather than the number of charges.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareloom.functions.dates import month_index
from fareloom.functions.money import (
    EUR_TOTAL_TYPE,
    NATIVE_TOTAL_TYPE,
    sum_or_zero,
    to_eur,
)
from fareloom.operators.revenue.coverage import (
    SERIES_KEY,
    SUBSCRIPTION_KEY,
    TENANT_CURRENCY_KEY,
    last_observed_month,
    subscription_months,
    with_observed_months,
)
from fareloom.operators.revenue.fx import with_monthly_rate


def subscription_churn(charges: DataFrame, monthly_rates: DataFrame) -> DataFrame:
    """Compute monthly churn per tenant: subscriptions covered in the previous month but not this one, and their MRR."""
    charges_with_rates = with_monthly_rate(
        with_observed_months(charges),
        monthly_rates,
        "currency_native",
        "mrr_month",
        "rate",
    )
    monthly_mrr = charges_with_rates.groupBy(*SUBSCRIPTION_KEY, "mrr_month").agg(
        F.sum(to_eur(F.col("mrr_native"), F.col("rate"))).alias("mrr_eur")
    )
    following_month = F.add_months("mrr_month", 1)
    next_covered_month = F.lead("mrr_month").over(
        Window.partitionBy(*SUBSCRIPTION_KEY).orderBy("mrr_month")
    )
    opening_count = F.count("*")
    churned_count = F.count_if("churns")
    return (
        monthly_mrr.withColumns(
            {
                "churn_month": following_month,
                "churns": ~next_covered_month.eqNullSafe(following_month),
            }
        )
        .filter(F.col("churn_month") <= last_observed_month(charges))
        .groupBy("client_code", "churn_month")
        .agg(
            opening_count.alias("opening_subscriptions"),
            churned_count.alias("churned_subscriptions"),
            (churned_count / opening_count).alias("churn_rate"),
            sum_or_zero(
                F.when(F.col("churns"), F.col("mrr_eur")), EUR_TOTAL_TYPE
            ).alias("churned_mrr_eur"),
        )
    )


def mrr_movements(charges: DataFrame) -> DataFrame:
    """Build the monthly bridge from opening to closing MRR, per tenant and currency."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("mrr_month")
    month = F.col("mrr_month")
    previous_month = F.lag("mrr_month").over(series_window)
    is_continuation = previous_month == F.add_months(month, -1)
    current_movement = F.struct(
        month,
        F.when(is_continuation, "CONTINUED")
        .when(previous_month.isNull(), "NEW")
        .otherwise("REACTIVATED")
        .alias("kind"),
        F.when(is_continuation, F.lag("mrr_native").over(series_window)).alias(
            "opening"
        ),
        F.col("mrr_native").alias("closing"),
    )
    churn_movement = F.struct(
        F.add_months(month, 1).alias("mrr_month"),
        F.lit("CHURNED").alias("kind"),
        F.col("mrr_native").alias("opening"),
        F.lit(None).cast(NATIVE_TOTAL_TYPE).alias("closing"),
    )
    is_active_next_month = F.lead("mrr_month").over(series_window) == F.add_months(
        month, 1
    )
    movements = F.when(is_active_next_month, F.array(current_movement)).otherwise(
        F.array(current_movement, churn_movement)
    )

    kind = F.col("kind")
    opening = F.col("opening")
    closing = F.col("closing")
    return (
        subscription_months(charges)
        .select(*TENANT_CURRENCY_KEY, movements.alias("steps"))
        .select(*TENANT_CURRENCY_KEY, F.inline("steps"))
        .filter(month <= last_observed_month(charges))
        .groupBy(*TENANT_CURRENCY_KEY, "mrr_month")
        .agg(
            sum_or_zero(opening).alias("opening_mrr"),
            sum_or_zero(F.when(kind == "NEW", closing)).alias("new_mrr"),
            sum_or_zero(F.when(kind == "REACTIVATED", closing)).alias(
                "reactivated_mrr"
            ),
            sum_or_zero(F.when(closing > opening, closing - opening)).alias(
                "expansion_mrr"
            ),
            sum_or_zero(F.when(closing < opening, opening - closing)).alias(
                "contraction_mrr"
            ),
            sum_or_zero(F.when(kind == "CHURNED", opening)).alias("churned_mrr"),
            sum_or_zero(closing).alias("closing_mrr"),
        )
    )


def cohort_retention(charges: DataFrame) -> DataFrame:
    """Compute active subscriptions and net revenue retention for each start-month cohort, by age in months."""
    cohort_key = (*TENANT_CURRENCY_KEY, "cohort_month")
    cohort_metrics = (
        subscription_months(charges)
        .withColumn(
            "cohort_month", F.min("mrr_month").over(Window.partitionBy(*SERIES_KEY))
        )
        .groupBy(
            *cohort_key,
            (month_index("mrr_month") - month_index("cohort_month")).alias("age"),
        )
        .agg(
            F.struct(
                F.count("*").alias("active"), F.sum("mrr_native").alias("mrr")
            ).alias("cell")
        )
    )
    # A cohort has at most one entry per month, so its metrics fit in a single map, which makes missing ages easy to fill.
    cohort_ages = (
        cohort_metrics.groupBy(*cohort_key)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("age", "cell"))).alias("by_age")
        )
        .withColumn(
            "oldest",
            month_index(last_observed_month(charges)) - month_index("cohort_month"),
        )
        .withColumn("age_months", F.explode(F.sequence(F.lit(0), "oldest")))
    )
    initial_metrics = F.try_element_at("by_age", F.lit(0))
    current_metrics = F.try_element_at("by_age", F.col("age_months"))
    mrr = F.coalesce(current_metrics["mrr"], F.lit(0).cast(NATIVE_TOTAL_TYPE))
    return cohort_ages.select(
        *cohort_key,
        "age_months",
        initial_metrics["active"].alias("cohort_size"),
        F.coalesce(current_metrics["active"], F.lit(0)).alias("active"),
        mrr.alias("mrr_native"),
        F.when(
            initial_metrics["mrr"] > 0,
            mrr.cast("double") / initial_metrics["mrr"].cast("double"),
        ).alias("net_retention"),
    )


def subscription_survival(charges: DataFrame) -> DataFrame:
    """Compute each tenant's Kaplan-Meier curve, using a subscription's first continuous coverage period as its lifetime."""
    subscription_window = Window.partitionBy(*SUBSCRIPTION_KEY).orderBy("mrr_month")
    months_since_start = month_index("mrr_month") - month_index(
        F.first("mrr_month").over(subscription_window)
    )
    lifetimes = (
        subscription_months(charges)
        .withColumns(
            {
                "months_covered": F.dense_rank().over(subscription_window),
                "months_elapsed": months_since_start + 1,
            }
        )
        .filter(F.col("months_covered") == F.col("months_elapsed"))
        .groupBy(*SUBSCRIPTION_KEY)
        .agg(
            F.max("months_covered").alias("lifetime_months"),
            F.max("mrr_month").alias("final_month"),
        )
        .withColumn("has_ended", F.col("final_month") < last_observed_month(charges))
    )
    counts = lifetimes.groupBy("client_code", "lifetime_months").agg(
        F.count_if("has_ended").alias("ended"),
        F.count_if(~F.col("has_ended")).alias("running"),
    )
    tenant_window = Window.partitionBy("client_code")
    at_risk = F.sum(F.col("ended") + F.col("running")).over(
        tenant_window.orderBy(F.desc("lifetime_months"))
    )
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        tenant_window.orderBy("lifetime_months")
    )
    return counts.withColumn("at_risk", at_risk).select(
        "client_code",
        "lifetime_months",
        "at_risk",
        "ended",
        "running",
        survival.alias("survival"),
    )
