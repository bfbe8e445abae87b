"""Revenue feed audits: missing FX rates, record reconciliation and late-arriving events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareloom.functions.dates import truncate_to_month, seconds_between
from fareloom.functions.money import EUR_TOTAL_TYPE, NATIVE_TOTAL_TYPE, sum_or_zero
from fareloom.operators.revenue.recognition import mrr_fact
from fareloom.operators.revenue.staging import deduplicate_events
from fareloom.operators.screening import accepted
from fareloom.sources.scratch import materialize

DELAY_PERCENTILES = {"median_delay": 50, "p95_delay": 95}


def fx_coverage_gaps(fact: DataFrame, monthly_rates: DataFrame) -> DataFrame:
    """Find the currencies and months where a missing or invalid FX rate excludes revenue from the reports."""
    native = F.struct(
        F.lit("NATIVE"), "currency_native", "eur_per_unit_native", "mrr_native"
    )
    reporting = F.struct(
        F.lit("REPORTING"), "reporting_currency", "eur_per_unit_reporting", F.lit(None)
    )
    schema = "struct<rate_role: string, currency: string, rate: decimal(18,6), amount: decimal(19,6)>"
    keys = ("rate_role", "currency", "recognition_month")
    gaps = (
        fact.select(
            "client_code",
            "recognition_month",
            F.inline(F.array(native.cast(schema), reporting.cast(schema))),
        )
        .filter(F.col("rate").isNull() | (F.col("rate") <= 0))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_distinct("client_code").alias("tenants"),
            F.sum("amount").cast(NATIVE_TOTAL_TYPE).alias("mrr_native"),
        )
    )
    quoted_months = monthly_rates.select(
        "currency",
        F.col("fx_month").alias("recognition_month"),
        F.lit(True).alias("quoted"),
    )
    reason = (
        F.when(F.col("currency").isNull(), "NO_CURRENCY")
        .when(F.col("recognition_month").isNull(), "NO_MONTH")
        .when(F.col("quoted"), "UNUSABLE_RATE")
        .otherwise("NO_QUOTE")
    )
    joined = gaps.join(quoted_months, ["currency", "recognition_month"], "left")
    return joined.select(
        *keys, reason.alias("reason"), "fact_rows", "tenants", "mrr_native"
    )


def renewal_reconciliation(
    validated_events: DataFrame, clients: DataFrame, monthly_rates: DataFrame
) -> DataFrame:
    """Count ingested records by outcome and sum double-counted revenue, per sender and landing month.

    The events are scanned three times, so materialize them first. All large joins use the unique ``row_id``.
    """
    events = accepted(validated_events)
    originals = deduplicate_events(events, "is_success").select(
        "row_id", F.lit(True).alias("is_original")
    )
    tenants = clients.select("client_code", F.lit(True).alias("is_known")).distinct()
    fact_totals = (
        mrr_fact(events, clients, monthly_rates)
        .join(tenants, "client_code", "left")
        .groupBy("row_id")
        .agg(
            F.count("*").alias("facts"),
            F.count_if(F.col("is_known").isNull()).alias("strays"),
            F.sum("mrr_eur").alias("mrr_eur"),
        )
    )
    is_original = F.col("is_original").isNotNull()
    is_success = F.col("is_success")
    is_redelivered = F.col("reason").isNull() & ~is_original
    return (
        validated_events.join(originals, "row_id", "left")
        .join(fact_totals, "row_id", "left")
        .groupBy("sender", truncate_to_month("landed_at").alias("landing_month"))
        .agg(
            F.count("*").alias("landed"),
            F.count("reason").alias("rejected"),
            F.count_if(is_redelivered).alias("redelivered"),
            F.count_if(is_original & is_success).alias("succeeded"),
            F.count_if(is_original & ~is_success).alias("failed"),
            F.count_if(is_original & is_success.isNull()).alias("unflagged"),
            sum_or_zero(F.col("facts"), "bigint").alias("fact_rows"),
            sum_or_zero(F.col("strays"), "bigint").alias("unknown_tenant_rows"),
            sum_or_zero(F.when(is_redelivered, F.col("mrr_eur")), EUR_TOTAL_TYPE).alias(
                "redelivered_mrr_eur"
            ),
        )
    )


def feed_freshness(events: DataFrame) -> DataFrame:
    """Report ingestion delay in seconds per tenant and event month, with exact percentiles.

    To avoid sorting entire groups, an hourly histogram of delays locates the bucket containing each
    percentile, and only those buckets are then counted at one-second granularity.
    """
    delays = materialize(
        events.dropna(subset="event_ts_utc").select(
            F.struct(
                "client_code", truncate_to_month("event_ts_utc").alias("event_month")
            ).alias("feed"),
            seconds_between(F.col("event_ts_utc"), F.col("landed_at")).alias("delay"),
            (truncate_to_month("landed_at") > truncate_to_month("event_ts_utc")).alias(
                "after_month"
            ),
        )
    ).withColumn("hour", F.floor(F.col("delay") / 3600))

    feed_window = Window.partitionBy("feed")
    histogram = (
        delays.groupBy("feed", "hour")
        .agg(
            F.count("*").alias("rows"),
            F.count_if("after_month").alias("late"),
            F.max("delay").alias("longest"),
        )
        .withColumns(
            {
                "earlier": F.sum("rows").over(feed_window.orderBy("hour"))
                - F.col("rows"),
                "deliveries": F.sum("rows").over(feed_window),
                "landed_after_month": F.sum("late").over(feed_window),
                "max_delay": F.max("longest").over(feed_window),
            }
        )
    )
    ranks = {
        name: F.expr(f"(deliveries * {percentile} + 99) div 100")
        for name, percentile in DELAY_PERCENTILES.items()
    }
    offset = F.col("earlier")
    target_buckets = histogram.filter(
        F.exists(
            F.array(*ranks.values()),
            lambda rank: (rank - offset).between(1, F.col("rows")),
        )
    )

    delay_counts = (
        delays.groupBy("feed", "hour", "delay")
        .count()
        .join(target_buckets, ["feed", "hour"])
    )
    cumulative_count = offset + F.sum("count").over(
        Window.partitionBy("feed", "hour").orderBy("delay")
    )
    return (
        delay_counts.withColumn("reached", cumulative_count)
        .groupBy("feed", "deliveries", "landed_after_month", "max_delay")
        .agg(
            *(
                F.min(F.when(F.col("reached") >= rank, F.col("delay"))).alias(name)
                for name, rank in ranks.items()
            )
        )
        .select("feed.*", "deliveries", "landed_after_month", *ranks, "max_delay")
    )
