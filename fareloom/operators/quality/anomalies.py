"""Detect well-formed but suspicious input that distorts revenue without failing any data quality rule."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareloom.functions.dates import valid_timezone_or_null, truncate_to_month
from fareloom.functions.expressions import alias_columns
from fareloom.operators.frames import union_all
from fareloom.operators.revenue.fx import closing_quotes

# Columns that must match across duplicate deliveries of an event.
_EVENT_COMPARISON_COLUMNS = (
    "is_success",
    "client_code",
    "subscription_id",
    "currency_native",
    "amount_native",
    "event_ts_utc",
)


def fx_rate_outliers(rates: DataFrame, factor: int = 2, days: int = 7) -> DataFrame:
    """Find positive quotes more than ``factor`` times above or below the centred rolling median.

    ``values_month`` flags a closing quote, where an error affects the whole month's revenue.
    """
    rate = F.col("eur_per_unit")
    median_rate = F.col("typical_rate")
    quotes = rates.filter(rate > 0).dropna(subset="currency")
    daily_rates = quotes.groupBy("currency", "rate_date").agg(
        F.min(rate).alias("lowest")
    )
    rolling_window = (
        Window.partitionBy("currency")
        .orderBy(F.unix_date("rate_date"))
        .rangeBetween(-days, days)
    )
    sorted_rates = F.sort_array(F.collect_list("lowest").over(rolling_window))
    rolling_median = F.get(sorted_rates, ((F.size(sorted_rates) - 1) / 2).cast("int"))
    medians = daily_rates.select(
        "currency", "rate_date", rolling_median.alias("typical_rate")
    )
    return (
        quotes.join(medians, ["currency", "rate_date"])
        .filter((rate > median_rate * factor) | (rate * factor < median_rate))
        .join(closing_quotes(rates), ["currency", "rate_date", "eur_per_unit"], "left")
        .withColumn(
            "values_month", F.col("fx_month").eqNullSafe(truncate_to_month("rate_date"))
        )
        .select(
            "row_id",
            "currency",
            "rate_date",
            "eur_per_unit",
            "typical_rate",
            "values_month",
        )
    )


def event_conflicts(events: DataFrame) -> DataFrame:
    """Find event IDs with conflicting deliveries and list the ``fields`` whose non-null values differ."""
    conflicting_fields = [
        F.when(F.min(name) != F.max(name), name) for name in _EVENT_COMPARISON_COLUMNS
    ]
    return (
        events.dropna(subset="event_id")
        .groupBy("event_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.concat_ws(",", *conflicting_fields).alias("fields"),
            F.min("amount_native").alias("least_amount"),
            F.max("amount_native").alias("greatest_amount"),
        )
        .filter(F.col("fields") != "")
    )


def tenant_config_issues(
    events: DataFrame, clients: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return one row per tenant and configuration ``issue``, with the tenant's count of successful ``renewals``."""
    quoted_currencies = (
        rates.filter(F.col("eur_per_unit") > 0).select("currency").distinct()
    )
    settings = clients.join(
        quoted_currencies, F.col("reporting_currency") == F.col("currency"), "left"
    ).select(
        "client_code",
        F.struct("client_name", "reporting_timezone", "reporting_currency").alias(
            "settings"
        ),
        valid_timezone_or_null(F.col("reporting_timezone")).isNull().alias("no_zone"),
        F.isnull("currency").alias("no_rate"),
    )
    renewal_counts = events.filter("is_success").groupBy("client_code").count()
    issues = {
        "NOT_CONFIGURED": F.count("settings") == 0,
        "REPEATED": F.count("settings") > 1,
        "CONFLICTING": F.min("settings") != F.max("settings"),
        "UNUSABLE_ZONE": F.bool_or("no_zone"),
        "UNQUOTED_CURRENCY": F.bool_or("no_rate"),
    }
    return (
        union_all([settings, renewal_counts])
        .dropna(subset="client_code")
        .groupBy("client_code")
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("renewals"),
            *alias_columns(issues)
        )
        .unpivot(["client_code", "renewals"], list(issues), "issue", "applies")
        .filter("applies")
        .select("client_code", "issue", "renewals")
    )
