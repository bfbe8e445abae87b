"""Incrementally maintained monthly revenue that handles late and out-of-order events and exchange rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.functions.money import EUR_TOTAL_TYPE, NATIVE_TOTAL_TYPE, total_to_eur
from fareloom.operators.revenue.fx import closing_quotes, with_monthly_rate
from fareloom.session import run_concurrently
from fareloom.sources.warehouse import ANALYTICS, Warehouse

TENANT_MONTH_KEY = ("client_code", "recognition_month")


def _combine_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*TENANT_MONTH_KEY, "currency_native").agg(
        F.sum("fact_rows").alias("fact_rows"),
        F.sum("unpriced_rows").alias("unpriced_rows"),
        F.sum("mrr_native").cast(NATIVE_TOTAL_TYPE).alias("mrr_native"),
    )


def _native_totals(renewals: DataFrame) -> DataFrame:
    renewals_with_counts = renewals.withColumns(
        {
            "fact_rows": F.lit(1),
            "unpriced_rows": F.col("mrr_native").isNull().cast("int"),
        }
    )
    return _combine_totals(renewals_with_counts)


def _convert_totals_to_eur(totals: DataFrame, quotes: DataFrame) -> DataFrame:
    rate = F.col("rate")
    unconverted_count = F.when(rate.isNull(), F.col("fact_rows")).otherwise(
        F.col("unpriced_rows")
    )
    return (
        with_monthly_rate(
            totals, quotes, "currency_native", "recognition_month", "rate"
        )
        .groupBy(*TENANT_MONTH_KEY)
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.sum(unconverted_count).alias("unconverted_rows"),
            F.sum(total_to_eur(F.col("mrr_native"), rate))
            .cast(EUR_TOTAL_TYPE)
            .alias("mrr_eur"),
        )
    )


class RevenueLedger:
    """Maintains a ``table`` of MRR in euros per tenant and month, plus the state needed to restate it.

    Conversion is exact and linear, so native totals per tenant, month and currency are the only event
    history needed: a late-arriving quote revalues its month without rereading any events.
    """

    def __init__(self, warehouse: Warehouse, layer: str = ANALYTICS):
        self._spark = warehouse.spark
        self._totals = warehouse.table(
            layer, "mrr_native_totals", combine=_combine_totals
        )
        self._quotes = warehouse.table(layer, "closing_quotes", combine=closing_quotes)
        self.table = warehouse.keyed_table(
            layer, "mrr_monthly_by_tenant", TENANT_MONTH_KEY
        )

    def merge(self, renewals: DataFrame, rates: DataFrame, batch_id: str) -> None:
        """Merge recognized renewals and daily rates into the ledger, and restate the affected months.

        Retrying a batch is idempotent and only completes unfinished work.
        """
        run_concurrently(
            self._spark,
            [
                lambda: self._totals.add(_native_totals(renewals), batch_id),
                lambda: self._quotes.add(closing_quotes(rates), batch_id),
            ],
        )
        affected_months = self._quotes.read_batch(batch_id).select(
            F.col("fx_month").alias("touched")
        )
        affected_months = affected_months.union(
            self._totals.read_batch(batch_id).select("recognition_month")
        ).distinct()
        totals = self._totals.read().join(
            affected_months,
            F.col("recognition_month").eqNullSafe(F.col("touched")),
            "left_semi",
        )
        self.table.upsert(_convert_totals_to_eur(totals, self._quotes.read()), batch_id)


def compare_reports(reported: DataFrame, restated: DataFrame) -> DataFrame:
    """Compare MRR per tenant and month between an earlier and a later ledger snapshot."""
    join_condition = [
        F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
        for name in TENANT_MONTH_KEY
    ]
    return (
        restated.alias("new")
        .join(reported.alias("old"), join_condition, "left")
        .select(
            *(f"new.{name}" for name in TENANT_MONTH_KEY),
            F.col("old.mrr_eur").alias("reported_mrr_eur"),
            F.col("new.mrr_eur").alias("restated_mrr_eur"),
            (F.col("new.fact_rows") - F.coalesce("old.fact_rows", F.lit(0))).alias(
                "late_rows"
            ),
            (~F.col("old.mrr_eur").eqNullSafe(F.col("new.mrr_eur"))).alias(
                "is_changed"
            ),
        )
    )
