"""Streaming jobs for monthly MRR, payment failure rates, recovered payments and subscription payment status."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareloom.operators.revenue.billing import INVOICE_KEY
from fareloom.operators.revenue.coverage import SUBSCRIPTION_KEY
from fareloom.operators.revenue.payments import (
    ATTEMPT_COLUMNS,
    combine_failure_rates,
    combine_signals,
    failure_rates,
    payment_signals,
    payment_status,
    retry_matches,
)
from fareloom.operators.revenue.recognition import recognized_renewals
from fareloom.operators.revenue.staging import stage_events, stage_fx_rates
from fareloom.plans.revenue_ledger import RevenueLedger
from fareloom.sources.landing import disambiguate_stored_row_ids
from fareloom.sources.scratch import materialize
from fareloom.sources.warehouse import LIVE, STATE, Warehouse
from fareloom.streaming.channels import multiplex_streams, demultiplex_stream
from fareloom.streaming.novelty import deduplicate_keys
from fareloom.streaming.sinks import start_stream

# Number of days covered by each partition of the attempts table.
_PERIOD_DAYS = 16


def _distinct_partition_values(df: DataFrame, partition_column: str) -> list[int]:
    """Collect a batch's distinct partition values. The result size is bounded by the date range or bucket count."""
    return [value for (value,) in df.select(partition_column).distinct().collect()]


class MonthlyRevenue:
    """Maintains each tenant's monthly MRR in euros as events and exchange rates arrive."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._tenants = warehouse.table(STATE, "tenant_settings")
        self._ledger = RevenueLedger(warehouse, LIVE)
        self.table = self._ledger.table

    def start(
        self,
        raw_events: DataFrame,
        raw_rates: DataFrame,
        clients: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start the query on raw renewal and FX rate streams. Tenant settings are fixed until the next start."""
        renewals = recognized_renewals(
            stage_events(raw_events), self._tenants.replace(clients)
        )
        amounts = renewals.select(
            "client_code", "recognition_month", "currency_native", "mrr_native"
        )
        multiplexed = multiplex_streams(
            {"renewals": amounts, "rates": stage_fx_rates(raw_rates)}
        )
        return start_stream(
            multiplexed, self._warehouse, "monthly_revenue", self._write, every
        )

    def _write(self, batch_df: DataFrame, batch: str) -> None:
        self._ledger.merge(
            demultiplex_stream(batch_df, "renewals"),
            demultiplex_stream(batch_df, "rates"),
            batch,
        )


class FailureRates:
    """Maintains each tenant's payment failure rate over sliding windows that start at every UTC midnight."""

    def __init__(self, warehouse: Warehouse, window_days: int = 7):
        self._warehouse = warehouse
        self._period_days = window_days
        self.table = warehouse.table(
            LIVE, "payment_failure_rates", combine=combine_failure_rates
        )

    def start(self, raw_events: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of raw renewal events, deduplicating identical attempts."""
        attempts = deduplicate_keys(stage_events(raw_events), ATTEMPT_COLUMNS)
        return start_stream(
            attempts, self._warehouse, "failure_rates", self._write, every, "update"
        )

    def _write(self, attempts: DataFrame, batch: str) -> None:
        self.table.add(failure_rates(attempts, self._period_days), batch)


class RetryMatches:
    """Joins each failed attempt to later successful attempts on the same invoice, regardless of arrival order.

    All attempts are retained because any of them may match a late event. A stream-stream join would keep an
    invoice's attempts in one task's state, whereas a table spreads a retry storm across many tasks.
    A batch reads only the partitions near its event times, so a late event adds at most three by default.
    """

    def __init__(self, warehouse: Warehouse, within_days: int = 14):
        self._warehouse = warehouse
        self._within_days = within_days
        self._attempts = warehouse.table(STATE, "invoice_attempts")
        self.table = warehouse.table(LIVE, "recovered_payments")

    def start(self, raw_events: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of raw renewal events."""
        attempts = (
            stage_events(raw_events)
            .select("row_id", *INVOICE_KEY, "is_success", "event_ts_utc")
            .dropna()
        )
        with_period = attempts.withColumn(
            "period",
            F.floor(F.unix_date(F.col("event_ts_utc").cast("date")) / _PERIOD_DAYS),
        )
        return start_stream(
            with_period, self._warehouse, "retry_matches", self._write, every
        )

    def _write(self, attempts: DataFrame, batch: str) -> None:
        self._attempts.add(
            disambiguate_stored_row_ids(attempts).withColumn("batch", F.lit(batch)),
            batch,
        )
        new_attempts = self._attempts.read_batch(batch)
        max_offset = math.ceil(self._within_days / _PERIOD_DAYS)
        periods = {
            period + offset
            for period in _distinct_partition_values(new_attempts, "period")
            for offset in range(-max_offset, max_offset + 1)
        }
        candidates = self._attempts.read().filter(F.col("period").isin(periods))
        prior_attempts = candidates.filter(F.col("batch") != batch)
        matches = retry_matches(new_attempts, candidates, self._within_days).union(
            retry_matches(prior_attempts, new_attempts, self._within_days)
        )
        self.table.add(matches, batch)


class SubscriptionStanding:
    """Maintains each subscription's payment status, handling late, duplicate and out-of-order events.

    A retry storm can leave a subscription with an unbounded number of unresolved failures, so they are
    stored as rows in a merge-on-read table rather than as a list in per-key streaming state.

    The table is hash-partitioned by subscription into ``buckets`` partitions. This count must not change once
    the table has data. A batch reads only the affected subscriptions' buckets and merges only their rows.
    """

    def __init__(self, warehouse: Warehouse, buckets: int = 32):
        self._warehouse = warehouse
        self._bucket = F.pmod(F.hash(*SUBSCRIPTION_KEY), F.lit(buckets))
        self._signals = warehouse.table(
            STATE,
            "payment_signals",
            combine=lambda df: self._filed(combine_signals(df)),
        )
        self.table = warehouse.keyed_table(
            LIVE, "subscription_standing", SUBSCRIPTION_KEY
        )

    def start(self, raw_events: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of raw renewal events."""
        events = stage_events(raw_events).select(
            *ATTEMPT_COLUMNS, "subscription_id", "quota_to_date"
        )
        return start_stream(
            events, self._warehouse, "subscription_standing", self._write, every
        )

    def _write(self, events: DataFrame, batch: str) -> None:
        self._signals.add(self._filed(payment_signals(events)), batch)
        new_signals = self._signals.read_batch(batch)
        bucket_filter = F.col("bucket").isin(
            _distinct_partition_values(new_signals, "bucket")
        )
        signals = self._signals.read(
            lambda df: df.filter(bucket_filter).join(
                new_signals, list(SUBSCRIPTION_KEY), "left_semi"
            )
        )
        self.table.upsert(payment_status(materialize(signals)), batch)

    def _filed(self, signals: DataFrame) -> DataFrame:
        return signals.withColumn("bucket", self._bucket)
