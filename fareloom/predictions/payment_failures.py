"""Payment failure model, using only features from the attempt itself and from earlier attempts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareloom.functions.dates import timestamp_ntz_lit
from fareloom.functions.expressions import alias_columns
from fareloom.operators.grouping import salt_bucket
from fareloom.operators.revenue.coverage import SUBSCRIPTION_KEY
from fareloom.operators.revenue.recognition import with_billing_period
from fareloom.operators.revenue.staging import deduplicate_events
from fareloom.predictions.fitting import fit_classifier, indicator
from fareloom.sources.scratch import materialize

_ATTEMPT_COLUMNS = ("row_id", "event_ts_utc", "failed")

# The failure rate assumed for a tenant or subscription without history.
_PRIOR_FAILURE_RATE = 0.1


def _daily_history(
    attempts: DataFrame, keys: tuple[str, ...], output_column: str
) -> DataFrame:
    """Build a struct of attempt history per key and day. Pre-aggregating by day bounds the window size.

    Each row is replicated per ``salt`` of its attempts, to spread the join for a skewed day across tasks.
    """
    daily_stats = (
        attempts.dropna(subset=list(keys))
        .groupBy(*keys, "day")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if("failed").alias("failures"),
            F.min(F.when(F.col("failed"), F.col("event_ts_utc"))).alias(
                "first_failure_of_day"
            ),
            F.collect_set("salt").alias("salts"),
        )
    )
    key_window = Window.partitionBy(*keys).orderBy("day")
    prior_days_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    history = F.struct(
        F.sum("attempts").over(prior_days_window).alias("attempts"),
        F.sum("failures").over(prior_days_window).alias("failures"),
        F.lag(F.col("failures") == F.col("attempts"))
        .over(key_window)
        .alias("last_day_failed"),
        "first_failure_of_day",
    )
    return (
        daily_stats.withColumn(output_column, history)
        .select(*keys, "day", output_column, F.explode("salts").alias("salt"))
        .hint("merge")
    )


def _log_odds(history: Column, prior_attempts: int) -> Column:
    attempts = F.coalesce(history["attempts"], F.lit(0))
    failures = F.coalesce(history["failures"], F.lit(0))
    smoothed_rate = (failures + prior_attempts * _PRIOR_FAILURE_RATE) / (
        attempts + prior_attempts
    )
    return F.log(smoothed_rate / (1 - smoothed_rate))


def attempt_features(events: DataFrame) -> DataFrame:
    """Return deduplicated attempts with labels and features. Features use only earlier outcomes to avoid leakage."""
    detail_columns = (
        "phase",
        "billing_period_hint",
        "paid_from_date",
        "quota_from_date",
        "quota_to_date",
    )
    deduplicated_df = deduplicate_events(
        events, "is_success", *SUBSCRIPTION_KEY, *detail_columns
    )
    labelled_df = deduplicated_df.withColumns(
        {"failed": ~F.col("is_success"), "day": F.col("event_ts_utc").cast("date")}
    )
    valid_df = labelled_df.dropna(subset=["failed", "day"]).drop("event_id")
    attempts = materialize(valid_df).withColumn("salt", salt_bucket("row_id"))
    subscription_history = F.col("own")
    billing_period = F.col("billing_period")
    features = {
        "is_annual": indicator(billing_period == "ANNUAL"),
        "is_quarterly": indicator(billing_period == "QUARTERLY"),
        "is_discounted": indicator(F.col("phase") == "DISCOUNT"),
        "is_overdue": indicator(
            F.datediff("day", F.coalesce("quota_from_date", "paid_from_date")) > 1
        ),
        "is_first_attempt": indicator(subscription_history["attempts"].isNull()),
        "last_day_failed": indicator(subscription_history["last_day_failed"]),
        "failed_earlier_today": indicator(
            subscription_history["first_failure_of_day"] < F.col("event_ts_utc")
        ),
        "subscription_odds": _log_odds(subscription_history, prior_attempts=5),
        "tenant_odds": _log_odds(F.col("tenant"), prior_attempts=100),
    }
    return (
        with_billing_period(attempts)
        .join(
            _daily_history(attempts, ("client_code",), "tenant"),
            ["client_code", "day", "salt"],
            "left",
        )
        .join(
            _daily_history(attempts, SUBSCRIPTION_KEY, "own"),
            [*SUBSCRIPTION_KEY, "day", "salt"],
            "left",
        )
        .select(*_ATTEMPT_COLUMNS, *alias_columns(features))
    )


def score_attempts(events: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Train on attempts before the cutoff and predict the failure probability of each later attempt."""
    attempts = materialize(attempt_features(events))
    is_before_cutoff = F.col("event_ts_utc") < timestamp_ntz_lit(cutoff)
    model = fit_classifier(
        attempts.filter(is_before_cutoff),
        "failed",
        attempts.drop(*_ATTEMPT_COLUMNS).columns,
        model_path,
    )
    predictions = model.transform(attempts.filter(~is_before_cutoff))
    return predictions.select(
        "row_id", "failed", F.col("prediction").alias("failure_probability")
    )
