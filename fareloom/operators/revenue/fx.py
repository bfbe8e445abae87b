"""Monthly and daily exchange rate lookups, and currency conversion of monthly amounts.

Rate tables grow with the number of currencies and dates, not with event volume. Joins against them
have no broadcast hint: Spark broadcasts them when their measured size allows and shuffles otherwise.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareloom.functions.dates import truncate_to_month
from fareloom.functions.money import from_eur, to_eur
from fareloom.operators.frames import union_all
from fareloom.sources.scratch import materialize


def closing_quotes(rates: DataFrame) -> DataFrame:
    """Return the last quote per currency and month. Break ties on date by highest rate, nulls last."""
    by_month = rates.groupBy(
        "currency", truncate_to_month("rate_date").alias("fx_month")
    )
    latest_quotes = by_month.agg(
        F.max(F.struct("rate_date", "eur_per_unit")).alias("quote")
    )
    return latest_quotes.select("currency", "fx_month", "quote.*")


def monthly_fx_rates(rates: DataFrame) -> DataFrame:
    """Return the closing rate per currency and month. Months without a quote are not forward-filled."""
    return closing_quotes(rates).drop("rate_date")


def with_monthly_rate(
    df: DataFrame,
    monthly_rates: DataFrame,
    currency_column: str,
    month_column: str,
    rate_column: str,
) -> DataFrame:
    """Left join the monthly rate on the given currency and month columns. Unmatched rows get a null rate."""
    lookup = monthly_rates.select("currency", "fx_month", "eur_per_unit").toDF(
        currency_column, month_column, rate_column
    )
    return df.join(lookup, [currency_column, month_column], "left").select(
        *df.columns, rate_column
    )


def _with_converted_mrr(renewals_with_rates: DataFrame) -> DataFrame:
    mrr_eur = to_eur(F.col("mrr_native"), F.col("eur_per_unit_native"))
    return renewals_with_rates.withColumns(
        {
            "mrr_eur": mrr_eur,
            "mrr_reporting_currency": from_eur(
                mrr_eur, F.col("eur_per_unit_reporting")
            ),
        }
    )


def with_monthly_fx(renewals: DataFrame, monthly_rates: DataFrame) -> DataFrame:
    """Convert ``mrr_native`` to euros and the tenant's reporting currency at the recognition month's rates.

    All conversions go through the euro, which needs its own quote like any other currency.
    """
    with_native_rate = with_monthly_rate(
        renewals,
        monthly_rates,
        "currency_native",
        "recognition_month",
        "eur_per_unit_native",
    )
    with_both_rates = with_monthly_rate(
        with_native_rate,
        monthly_rates,
        "reporting_currency",
        "recognition_month",
        "eur_per_unit_reporting",
    )
    return _with_converted_mrr(with_both_rates)


def fx_rates_as_of(lookup_keys: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the latest non-null quote as of each distinct ``currency`` and ``day``. Break ties by highest rate."""
    quote = F.struct("rate_date", "eur_per_unit").alias("quote")
    quotes = rates.dropna(subset="eur_per_unit").select(
        "currency", F.col("rate_date").alias("day"), quote
    )
    by_currency_day = (
        union_all([lookup_keys, quotes])
        .dropna(subset=["currency", "day"])
        .groupBy("currency", "day")
    )
    daily_quotes = by_currency_day.agg(
        F.max("quote").alias("quote"), F.bool_or(F.isnull("quote")).alias("is_asked")
    )
    forward_filled_quote = F.last("quote", ignorenulls=True).over(
        Window.partitionBy("currency").orderBy("day")
    )
    return (
        daily_quotes.withColumn("quote", forward_filled_quote)
        .filter("is_asked")
        .select("currency", "day", "quote.*")
    )


def with_daily_fx(renewals: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert ``mrr_native`` at the latest quotes on or before the recognition date, with no staleness limit.

    Rates are resolved only for the currency and date pairs in the renewals, regardless of gaps between quotes.
    This turns the as-of lookup into an equi-join against a materialized table of known size.
    """
    renewals = materialize(renewals)
    currencies = F.explode(F.array("currency_native", "reporting_currency"))
    lookup = materialize(
        fx_rates_as_of(
            renewals.select(currencies, "recognition_date").toDF("currency", "day"),
            rates,
        )
    )

    def with_quote(
        df: DataFrame, currency_column: str, date_column: str, rate_column: str
    ) -> DataFrame:
        join_keys = [currency_column, "recognition_date"]
        joined = df.join(
            lookup.toDF(*join_keys, date_column, rate_column), join_keys, "left"
        )
        return joined.select(*df.columns, date_column, rate_column)

    with_native_rate = with_quote(
        renewals, "currency_native", "rate_date", "eur_per_unit_native"
    )
    return _with_converted_mrr(
        with_quote(
            with_native_rate,
            "reporting_currency",
            "reporting_rate_date",
            "eur_per_unit_reporting",
        )
    )
