"""Approximate distinct payer counts and quantiles over renewals, using bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareloom.functions.dates import month_index
from fareloom.functions.sketches import distinct_estimate, distinct_sketch
from fareloom.sources.scratch import materialize

# The relative rank error of the approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def payer_sketches(renewals: DataFrame) -> DataFrame:
    """Return the renewal count and a mergeable sketch of subscription IDs per tenant and month."""
    return (
        renewals.dropna(subset=["client_code", "subscription_id", "recognition_month"])
        .groupBy("client_code", "recognition_month")
        .agg(
            F.count("*").alias("renewals"),
            distinct_sketch(F.col("subscription_id")).alias("payers"),
        )
    )


def paying_subscriptions(sketches: DataFrame) -> DataFrame:
    """Estimate distinct paying subscriptions per month and trailing 12 months, using only ``payer_sketches``."""
    trailing_year_window = (
        Window.partitionBy("client_code")
        .orderBy(month_index("recognition_month"))
        .rangeBetween(-11, 0)
    )
    return sketches.withColumn(
        "payers_in_year", F.hll_union_agg("payers").over(trailing_year_window)
    ).select(
        "client_code",
        "recognition_month",
        "renewals",
        distinct_estimate(F.col("payers")).alias("paying_month"),
        distinct_estimate(F.col("payers_in_year")).alias("paying_year"),
    )


def charge_quantiles(
    fact: DataFrame, percents: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate ``mrr_eur`` percentiles per tenant and billing period, returning values present in the input.

    The sketch uses doubles, which cannot represent every amount exactly. A second pass over the
    materialized amounts maps each estimate back to its exact decimal value.
    """
    keys = ("client_code", "billing_period")
    amounts = materialize(fact.select(*keys, "mrr_eur").dropna(subset="mrr_eur"))
    keyed_amounts = amounts.withColumn("group", F.struct(*keys))
    mrr_as_double = F.col("mrr_eur").cast("double")
    probabilities = [percent / 100 for percent in percents]
    approx_quantiles = keyed_amounts.groupBy("group").agg(
        F.percentile_approx(mrr_as_double, probabilities, QUANTILE_ACCURACY).alias(
            "cuts"
        )
    )
    exact_amount_aggs = [
        F.max(F.when(mrr_as_double == F.col("cuts")[index], F.col("mrr_eur"))).alias(
            f"p{percent}"
        )
        for index, percent in enumerate(percents)
    ]
    return (
        keyed_amounts.join(materialize(approx_quantiles), "group")
        .groupBy(*keys)
        .agg(F.count("*").alias("fact_rows"), *exact_amount_aggs)
    )
