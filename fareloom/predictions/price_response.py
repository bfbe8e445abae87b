"""Churn uplift from list price increases, estimated per tenant and plan.

Renewals are automatic, so subscribers react to an increase once they have been billed for it. Churn after
the first bill at a higher list price is compared with churn after a bill at an unchanged price, and the
excess is assumed to be proportional to the increase. Most plans have had few increases, so plan estimates
are shrunk towards the tenant's, and those towards the cross-tenant estimate, more so for smaller samples.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareloom.functions.money import months_in_period
from fareloom.operators.catalog.pricing import with_list_price, with_offer
from fareloom.operators.revenue.coverage import (
    SUBSCRIPTION_KEY,
    last_observed_month,
    with_covered_months,
)
from fareloom.sources.scratch import materialize

PLAN_KEY = ("client_code", "base_product", "billing_period")

# Sensitivity is reported for a relative price increase of this size.
REFERENCE_PRICE_INCREASE = 0.1

# Prior weights: the bill count (at an unchanged price or the reference increase) at which a group and its parent have equal weight.
BASELINE_PRIOR = 50
UPLIFT_PRIOR = 200


def renewal_decisions(charges: DataFrame, price_history: DataFrame) -> DataFrame:
    """Return each renewal bill whose period has ended, with its list ``price_change`` and a ``churned`` flag.

    First bills are excluded: they have no previous price, and their churn is higher for unrelated reasons.
    """
    series_keys = (*PLAN_KEY, "subscription_id", "hub", "currency")
    paid_charges = with_offer(charges).filter(F.col("amount_native") > 0)
    price = F.col("price")
    due_month = F.add_months(
        "recognition_month", months_in_period(F.col("billing_period"))
    )
    previous_price = F.lag(price).over(
        Window.partitionBy(*series_keys).orderBy("mrr_month")
    )
    bills = (
        with_list_price(
            paid_charges,
            price_history,
            "event_ts_utc",
            "price",
            F.struct("subscription_id", "event_ts_utc"),
        )
        .filter(price > 0)
        .groupBy(*series_keys, due_month.alias("mrr_month"))
        .agg(F.max(price).alias("price"))
        .withColumn("price_change", (price / previous_price - 1).cast("double"))
        .filter(
            F.col("price_change").isNotNull()
            & (F.col("mrr_month") <= last_observed_month(charges))
        )
    )
    covered_months = (
        with_covered_months(charges)
        .select(*SUBSCRIPTION_KEY, "mrr_month", F.lit(False).alias("churned"))
        .distinct()
    )
    # Force a sort-merge join: Spark estimates the size of covered months from the charges, which are far fewer.
    return bills.join(
        covered_months.hint("merge"), [*SUBSCRIPTION_KEY, "mrr_month"], "left"
    ).fillna({"churned": True})


def _with_shrinkage_estimate(
    plans: DataFrame,
    output_column: str,
    total: Column,
    weight: Column,
    prior_weight: int,
    grouping_levels: list[list[str]],
) -> DataFrame:
    """Add ``total / weight`` per plan, with hierarchical shrinkage towards the ratios of its parent groups."""
    estimate = plans.select(F.try_divide(F.sum(total), F.sum(weight))).scalar()
    joined_df = plans
    for depth, keys in enumerate(grouping_levels):
        group_totals = F.struct(
            F.sum(total).alias("total"), F.sum(weight).alias("weight")
        ).alias(f"level_{depth}")
        joined_df = joined_df.join(plans.groupBy(*keys).agg(group_totals), keys)
        estimate = (F.col(f"level_{depth}.total") + prior_weight * estimate) / (
            F.col(f"level_{depth}.weight") + prior_weight
        )
    return materialize(
        joined_df.select(
            *plans.columns,
            ((total + prior_weight * estimate) / (weight + prior_weight)).alias(
                output_column
            ),
        )
    )


def price_response(decisions: DataFrame) -> DataFrame:
    """Return each plan's bill counts, baseline churn and the estimated effect of a 10% price increase.

    ``churn_uplift`` is the added churn probability after the first bill with that increase, or null if no
    increase has ever been observed. ``revenue_effect`` is the relative change in the next bill's expected
    amount. Price increases are not randomized, so treat both as indicative rather than causal.
    """
    is_unchanged = F.col("price_change") == 0
    is_increase = F.col("price_change") > 0
    churned = F.col("churned")
    plans = materialize(
        decisions.groupBy(*PLAN_KEY).agg(
            F.count_if(is_unchanged).alias("steady_bills"),
            F.count_if(is_unchanged & churned).alias("steady_churned"),
            F.count_if(is_increase).alias("raised_bills"),
            F.count_if(is_increase & churned).alias("raised_churned"),
            F.avg(F.when(is_increase, F.col("price_change"))).alias("average_rise"),
        )
    )
    baseline_levels = [["billing_period"], ["client_code", "billing_period"]]
    plans = _with_shrinkage_estimate(
        plans,
        "baseline_churn",
        F.col("steady_churned"),
        F.col("steady_bills"),
        BASELINE_PRIOR,
        baseline_levels,
    )

    baseline = F.col("baseline_churn")
    raised_bills = F.col("raised_bills")
    excess_churn = F.col("raised_churned") - raised_bills * baseline
    normalized_exposure = (
        raised_bills * F.coalesce("average_rise", F.lit(0.0)) / REFERENCE_PRICE_INCREASE
    )
    plans = _with_shrinkage_estimate(
        plans,
        "churn_uplift",
        excess_churn,
        normalized_exposure,
        UPLIFT_PRIOR,
        [["client_code"]],
    )

    unclipped_churn = baseline + F.col("churn_uplift")
    churn_after_increase = (
        F.when(unclipped_churn < 0, 0.0)
        .when(unclipped_churn > 1, 1.0)
        .otherwise(unclipped_churn)
    )
    billing_ratio = F.try_divide(
        (1 + REFERENCE_PRICE_INCREASE) * (1 - churn_after_increase), 1 - baseline
    )
    return plans.withColumns(
        {"churn_after_rise": churn_after_increase, "revenue_effect": billing_ratio - 1}
    )
