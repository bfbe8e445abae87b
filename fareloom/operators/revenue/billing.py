"""Billing operations on staged events: double billing, invoice recovery and continuous coverage periods."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareloom.functions.dates import seconds_between
from fareloom.operators.grouping import spread_join, with_key_aggregates
from fareloom.operators.revenue.coverage import SUBSCRIPTION_KEY
from fareloom.operators.revenue.staging import deduplicate_events
from fareloom.sources.scratch import materialize

INVOICE_KEY = ("client_code", "invoice_id")

# Bucket width for the range join. Paid periods are only compared when they share a date bucket.
_BUCKET_DAYS = 64

# Periods longer than this many buckets, such as open-ended ones, go in one catch-all bucket instead of being exploded.
_LONG_PERIOD_THRESHOLD = 32
_CATCH_ALL_BUCKET = -(2**31)


def paid_periods(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated successful payments that have a subscription key and a valid date range."""
    deduplicated = deduplicate_events(
        events,
        "is_success",
        *SUBSCRIPTION_KEY,
        "quota_from_date",
        "quota_to_date",
        *extra_columns,
    )
    has_valid_range = F.col("quota_from_date") <= F.col("quota_to_date")
    payments = deduplicated.filter(F.col("is_success") & has_valid_range).dropna(
        subset=list(SUBSCRIPTION_KEY)
    )
    return payments.select(
        "row_id", *SUBSCRIPTION_KEY, "quota_from_date", "quota_to_date", *extra_columns
    )


def _date_bucket(day: str) -> Column:
    return F.floor(F.unix_date(day) / _BUCKET_DAYS)


def double_billing(events: DataFrame) -> DataFrame:
    """Return all pairs of positive charges on the same subscription whose paid periods overlap.

    Two periods overlap exactly when the later one starts inside the earlier one, so each start date
    is joined only to the periods in its date bucket rather than to the subscription's full history.
    """
    periods = paid_periods(events, "invoice_id", "amount_native").filter(
        F.col("amount_native") > 0
    )
    periods = materialize(periods.drop("amount_native"))
    period = F.struct("quota_from_date", "row_id", "quota_to_date", "invoice_id")
    start_bucket = _date_bucket("quota_from_date")
    end_bucket = _date_bucket("quota_to_date")
    is_long = end_bucket - start_bucket > _LONG_PERIOD_THRESHOLD
    buckets = F.when(is_long, F.lit([_CATCH_ALL_BUCKET])).otherwise(
        F.sequence(start_bucket, end_bucket)
    )
    bucketed_periods = periods.select(
        *SUBSCRIPTION_KEY, F.explode(buckets).alias("stretch"), period.alias("earlier")
    )
    catch_all_candidates = periods.join(
        materialize(periods.filter(is_long).select(*SUBSCRIPTION_KEY).distinct()),
        list(SUBSCRIPTION_KEY),
    )
    bucketed_starts = periods.select(
        *SUBSCRIPTION_KEY, start_bucket.alias("stretch"), period.alias("later")
    ).union(
        catch_all_candidates.select(*SUBSCRIPTION_KEY, F.lit(_CATCH_ALL_BUCKET), period)
    )

    earlier, later = F.col("earlier"), F.col("later")
    overlap_end = F.least(earlier.quota_to_date, later.quota_to_date)
    return (
        spread_join(bucketed_periods, bucketed_starts, [*SUBSCRIPTION_KEY, "stretch"])
        .filter((earlier < later) & (later.quota_from_date <= earlier.quota_to_date))
        .select(
            F.least(earlier.row_id, later.row_id).alias("first_row_id"),
            F.greatest(earlier.row_id, later.row_id).alias("second_row_id"),
            *SUBSCRIPTION_KEY,
            later.quota_from_date.alias("overlap_start"),
            (F.datediff(overlap_end, later.quota_from_date) + 1).alias("overlap_days"),
            F.coalesce(earlier.invoice_id == later.invoice_id, F.lit(False)).alias(
                "same_invoice"
            ),
        )
    )


def subscription_spells(events: DataFrame) -> DataFrame:
    """Merge paid periods into continuous coverage intervals (spells), with the gap in days before each.

    Periods are first aggregated to one row per start date, which bounds the size of each window partition.
    """
    periods_by_start = (
        paid_periods(events)
        .groupBy(*SUBSCRIPTION_KEY, "quota_from_date")
        .agg(
            F.max("quota_to_date").alias("quota_to_date"),
            F.count("*").alias("renewals"),
        )
    )
    subscription_window = Window.partitionBy(*SUBSCRIPTION_KEY).orderBy(
        "quota_from_date"
    )
    covered_until = F.max("quota_to_date").over(
        subscription_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_days = F.datediff("quota_from_date", covered_until) - 1
    return (
        periods_by_start.withColumn("lapse_days", F.when(gap_days > 0, gap_days))
        .withColumn("spell", F.count("lapse_days").over(subscription_window))
        .groupBy(*SUBSCRIPTION_KEY, "spell")
        .agg(
            F.min("quota_from_date").alias("spell_start"),
            F.max("quota_to_date").alias("spell_end"),
            F.sum("renewals").alias("renewals"),
            F.max("lapse_days").alias("lapse_days"),
        )
        .drop("spell")
    )


def invoice_recovery(events: DataFrame) -> DataFrame:
    """Return each invoice with a failed attempt and the time of its first subsequent success, if any.

    Retry storms can heavily skew the number of attempts per invoice, so no step sorts an invoice's rows.
    """
    deduplicated = deduplicate_events(
        events, *INVOICE_KEY, "is_success", "currency_native", "amount_native"
    )
    attempts = materialize(
        deduplicated.dropna(subset=[*INVOICE_KEY, "is_success", "event_ts_utc"]).drop(
            "event_id"
        )
    )
    attempt = F.struct("event_ts_utc", "row_id", "currency_native", "amount_native")
    is_success = F.col("is_success")
    first_failure = F.col("first_failure")
    recovery = F.col("recovery")

    failure_aggs = {"first_failure": F.min(F.when(~is_success, attempt))}
    attempts_since_failure = with_key_aggregates(
        attempts, INVOICE_KEY, failure_aggs, F.col("row_id")
    ).filter(attempt >= first_failure)
    recovery_aggs = {"recovery": F.min(F.when(is_success, attempt))}
    invoices = (
        with_key_aggregates(
            materialize(attempts_since_failure),
            INVOICE_KEY,
            recovery_aggs,
            F.col("row_id"),
        )
        .filter(recovery.isNull() | (attempt < recovery))
        .groupBy(
            *INVOICE_KEY,
            first_failure.event_ts_utc.alias("first_failed_at"),
            first_failure.currency_native.alias("currency_native"),
            first_failure.amount_native.alias("amount_native"),
        )
        .agg(
            F.count("*").alias("failed_attempts"),
            F.min(recovery.event_ts_utc).alias("recovered_at"),
        )
    )
    return invoices.withColumn(
        "seconds_to_recover",
        seconds_between(F.col("first_failed_at"), F.col("recovered_at")),
    )
