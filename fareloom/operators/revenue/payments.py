"""Payment health metrics from staged events: failure rates, outages, recoveries and subscription payment status.

Streaming jobs use the ``combine_*`` functions to merge the results of separate batches.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareloom.operators.grouping import first_per_key, spread_join, with_key_aggregates
from fareloom.operators.revenue.billing import INVOICE_KEY
from fareloom.operators.revenue.coverage import SUBSCRIPTION_KEY

# Deduplication key: deliveries that match on these columns are the same payment attempt.
ATTEMPT_COLUMNS = ("event_id", "client_code", "is_success", "event_ts_utc")


def failure_rates(attempts: DataFrame, period_days: int) -> DataFrame:
    """Compute per-tenant failure rates from deduplicated attempts, in sliding windows starting each UTC midnight."""
    daily_counts = attempts.groupBy(
        "client_code", F.col("event_ts_utc").cast("date").alias("day")
    ).agg(
        F.count("*").alias("attempts"),
        F.count_if(~F.col("is_success")).alias("failures"),
    )
    period_starts = F.array(
        *(F.date_sub("day", offset) for offset in range(period_days))
    ).cast("array<timestamp_ntz>")
    return combine_failure_rates(
        daily_counts.withColumn("period_start", F.explode(period_starts))
    )


def combine_failure_rates(counts: DataFrame) -> DataFrame:
    """Merge the ``failure_rates`` of batches that have no attempts in common."""
    attempts = F.sum("attempts")
    failures = F.sum("failures")
    return counts.groupBy("client_code", "period_start").agg(
        attempts.alias("attempts"),
        failures.alias("failures"),
        (failures / attempts).alias("failure_rate"),
    )


def gateway_outages(
    events: DataFrame, min_failures: int = 5, z_threshold: float = 4
) -> DataFrame:
    """Detect UTC days on which a tenant's invoice failure rate is significantly above its baseline.

    Only an invoice's first attempt counts, so one card's retry storm does not look like an outage.
    Failures must exceed the expected count by more than ``z_threshold`` binomial standard deviations.
    """
    attempts = events.select(
        "row_id", *INVOICE_KEY, "is_success", "event_ts_utc"
    ).dropna()
    tenant_window = Window.partitionBy("client_code")
    baseline_rate = F.col("usual_failure_rate")
    failures = F.col("failures")
    expected_failures = F.col("invoices") * baseline_rate
    return (
        first_per_key(attempts, INVOICE_KEY, F.struct("event_ts_utc", "row_id"))
        .groupBy("client_code", F.col("event_ts_utc").cast("date").alias("day"))
        .agg(
            F.count("*").alias("invoices"),
            F.count_if(~F.col("is_success")).alias("failures"),
        )
        .withColumn(
            "usual_failure_rate",
            F.sum(failures).over(tenant_window) / F.sum("invoices").over(tenant_window),
        )
        .filter(
            (failures >= min_failures)
            & (
                failures
                > expected_failures
                + z_threshold * F.sqrt(expected_failures * (1 - baseline_rate))
            )
        )
    )


def retry_matches(
    failure_candidates: DataFrame, success_candidates: DataFrame, within_days: int
) -> DataFrame:
    """Join each failure to every success on the same invoice from 0 to ``within_days`` days later, inclusive.

    The join key includes a time bucket ``within_days`` wide, and each failure is matched against its
    own bucket and the next. This avoids comparing an invoice's full history, and the pairs from a
    retry storm are distributed across many tasks.
    """
    bucket = F.floor(F.unix_date(F.col("event_ts_utc").cast("date")) / within_days)

    def prepare_join_side(
        attempts: DataFrame, outcome: str, bucket_expr: Column
    ) -> DataFrame:
        projected = attempts.select(*INVOICE_KEY, bucket_expr, "row_id", "event_ts_utc")
        return projected.toDF(
            *INVOICE_KEY, "stretch", f"{outcome}_row_id", f"{outcome}_at"
        )

    deadline = F.col("failed_at") + F.make_dt_interval(F.lit(within_days))
    failures = prepare_join_side(
        failure_candidates.filter("NOT is_success"),
        "failed",
        F.explode(F.array(bucket, bucket + 1)),
    )
    return (
        spread_join(
            failures,
            prepare_join_side(success_candidates.filter("is_success"), "paid", bucket),
            [*INVOICE_KEY, "stretch"],
        )
        .filter(F.col("paid_at").between(F.col("failed_at"), deadline))
        .select("failed_row_id", "paid_row_id", *INVOICE_KEY, "failed_at", "paid_at")
    )


def payment_signals(events: DataFrame) -> DataFrame:
    """Aggregate events for ``payment_status``: one row for a subscription's successes, and one per failed event."""
    is_success = F.col("is_success")
    return combine_signals(
        events.dropna(subset=[*ATTEMPT_COLUMNS, "subscription_id"]).select(
            *SUBSCRIPTION_KEY,
            F.when(~is_success, F.col("event_id")).alias("failed_event_id"),
            F.when(~is_success, F.col("event_ts_utc")).alias("failed_at"),
            F.when(is_success, F.col("event_ts_utc")).alias("paid_at"),
            F.when(is_success, F.col("quota_to_date")).alias("paid_through"),
        )
    )


def combine_signals(signals: DataFrame) -> DataFrame:
    """Merge ``payment_signals`` across batches. The merge is idempotent and order-independent."""
    return signals.groupBy(*SUBSCRIPTION_KEY, "failed_event_id").agg(
        *(F.max(name).alias(name) for name in ("failed_at", "paid_at", "paid_through"))
    )


def payment_status(signals: DataFrame) -> DataFrame:
    """Return each subscription's last payment, count of later failures and status: AT_RISK if any, else PAID."""
    last_paid = F.col("last_paid")
    open_failures = F.count(
        F.when(
            last_paid.isNull() | (F.col("failed_at") > last_paid),
            F.col("failed_event_id"),
        )
    )
    return (
        with_key_aggregates(
            signals,
            SUBSCRIPTION_KEY,
            {"last_paid": F.max("paid_at")},
            F.col("failed_event_id"),
        )
        .groupBy(*SUBSCRIPTION_KEY)
        .agg(
            F.max("paid_at").alias("last_paid_at"),
            F.max("paid_through").alias("paid_through"),
            open_failures.alias("open_failures"),
            F.when(open_failures > 0, "AT_RISK").otherwise("PAID").alias("standing"),
        )
    )
