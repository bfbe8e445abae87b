"""Churn model for active subscriptions, over a horizon of a few months.

Each past month in which a subscription was covered is a training example. Features are computed as of
the end of that month, and the label is whether the subscription had no coverage at the horizon.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareloom.functions.dates import timestamp_ntz_lit, month_index, shift_month
from fareloom.functions.expressions import alias_columns
from fareloom.functions.money import months_in_period
from fareloom.operators.frames import union_all
from fareloom.operators.revenue.coverage import (
    SUBSCRIPTION_KEY,
    subscription_months,
    with_covered_months,
)
from fareloom.operators.revenue.recognition import RECOGNITION_DATE_COLUMNS, charges
from fareloom.predictions.fitting import fit_classifier, indicator
from fareloom.sources.scratch import materialize

# The columns of staged events that the model reads.
INPUT_COLUMNS = (
    *("row_id", "event_id", "event_ts_utc", "is_success", *SUBSCRIPTION_KEY),
    *(
        "currency_native",
        "amount_native",
        *RECOGNITION_DATE_COLUMNS,
        "quota_to_date",
        "billing_period_hint",
    ),
)

_SNAPSHOT_COLUMNS = (*SUBSCRIPTION_KEY, "month", "is_covered", "gone_later")


def _monthly_activity(
    payments: DataFrame, failures: DataFrame, scoring_keys: DataFrame
) -> DataFrame:
    """Return one row per subscription and month with a payment, a failure, coverage or a row in ``scoring_keys``."""
    event_month = month_index("event_ts_utc").alias("month")
    period_months = months_in_period(F.col("billing_period"))
    coverage = F.struct(
        (month_index("recognition_month") + period_months - 1).alias("until"),
        period_months.alias("months"),
    )
    activity_dfs = (
        scoring_keys,
        payments.select(*SUBSCRIPTION_KEY, event_month, coverage.alias("cover")),
        failures.select(*SUBSCRIPTION_KEY, event_month, "event_id").distinct(),
        with_covered_months(payments).select(
            *SUBSCRIPTION_KEY, month_index("mrr_month").alias("month"), "mrr_month"
        ),
    )
    return (
        union_all(activity_dfs)
        .groupBy(*SUBSCRIPTION_KEY, "month")
        .agg(
            F.max("cover").alias("cover"),
            F.count("cover").alias("payments"),
            F.count("event_id").alias("failures"),
            (F.count("mrr_month") > 0).alias("is_covered"),
        )
    )


def _feature_snapshots(activity: DataFrame, horizon_months: int) -> DataFrame:
    subscription_window = Window.partitionBy(*SUBSCRIPTION_KEY).orderBy("month")
    horizon_window = subscription_window.rangeBetween(horizon_months, horizon_months)
    snapshots = activity.withColumns(
        {
            "cover": F.max("cover").over(subscription_window),
            "all_payments": F.sum("payments").over(subscription_window),
            "all_failures": F.sum("failures").over(subscription_window),
            "gone_later": F.count_if("is_covered").over(horizon_window) == 0,
        }
    )
    prepaid_months = F.col("cover.until") - F.col("month")
    period_months = F.col("cover.months")
    is_due = prepaid_months < horizon_months
    features = {
        "is_prepaid": indicator(~is_due),
        "quarterly_renewal_due": indicator(is_due & (period_months == 3)),
        "annual_renewal_due": indicator(is_due & (period_months == 12)),
        "is_overdue": indicator(prepaid_months < 0),
        "failed_this_month": indicator(F.col("failures") > 0),
        "log_payments": F.log1p("all_payments"),
        "log_failures": F.log1p("all_failures"),
    }
    return snapshots.select(*_SNAPSHOT_COLUMNS, *alias_columns(features))


def score_subscriptions(
    events: DataFrame,
    clients: DataFrame,
    month: date,
    model_path: str,
    horizon_months: int = 3,
) -> DataFrame:
    """Predict the probability that each subscription covered in ``month`` has no coverage at the horizon.

    Predictions use only events up to the end of that month; later events only supply the ``churned`` label.
    ``events`` is read twice, so pass a materialized DataFrame.
    """
    all_charges = materialize(charges(events, clients))
    target_month = shift_month(month, horizon_months)
    outcomes = materialize(
        subscription_months(all_charges)
        .filter(F.col("mrr_month").isin(month, target_month))
        .groupBy(*SUBSCRIPTION_KEY)
        .agg(
            F.min("mrr_month").alias("since"),
            (F.max("mrr_month") < target_month).alias("churned"),
        )
        .filter(F.col("since") == month)
    )
    scoring_month_index = month_index(F.lit(month))
    is_observed = F.col("event_ts_utc") < timestamp_ntz_lit(shift_month(month, 1))
    activity = _monthly_activity(
        all_charges.filter(is_observed),
        events.filter(is_observed & ~F.col("is_success")),
        outcomes.select(*SUBSCRIPTION_KEY, scoring_month_index.alias("month")),
    )
    snapshots = materialize(_feature_snapshots(activity, horizon_months))
    train_df = snapshots.filter(
        F.col("is_covered") & (F.col("month") + horizon_months <= scoring_month_index)
    )
    model = fit_classifier(
        train_df, "gone_later", snapshots.drop(*_SNAPSHOT_COLUMNS).columns, model_path
    )
    predictions = model.transform(
        snapshots.filter(F.col("month") == scoring_month_index).join(
            outcomes, list(SUBSCRIPTION_KEY)
        )
    )
    return predictions.select(
        *SUBSCRIPTION_KEY, "churned", F.col("prediction").alias("churn_probability")
    )
