"""Audit charges against catalog list prices and measure the impact of price changes on subscriptions.

These functions expect a materialized copy of ``recognition.charges`` that includes ``PLAN_COLUMNS``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.dates import truncate_to_month
from fareloom.operators.catalog.versions import PRICE_KEY
from fareloom.operators.grouping import salt_bucket
from fareloom.operators.revenue.coverage import SUBSCRIPTION_KEY, with_covered_months

PLAN_COLUMNS = ("hub", "base_product")
OFFER_KEY = ("hub", *PRICE_KEY)


def with_offer(charges: DataFrame) -> DataFrame:
    """Add each charge's plan and currency under the catalog's column names."""
    return charges.withColumns(
        {"item_name": F.col("base_product"), "currency": F.col("currency_native")}
    )


def with_list_price(
    offers: DataFrame,
    price_history: DataFrame,
    time_column: str,
    output_column: str,
    salt_by: str | Column = "row_id",
) -> DataFrame:
    """Add the list price for each row's offer as of ``time_column``, or null if none was in effect.

    Price intervals are first bucketed by the months in which their offer occurs, so each row joins only
    to its own month's intervals regardless of history length. Intervals are replicated across that month's
    salt values, derived from ``salt_by``, to spread a skewed offer over many tasks.
    """
    month = F.col("month")
    event_time = F.col(time_column)
    valid_to = F.col("valid_to")
    salted = offers.withColumns(
        {"month": truncate_to_month(time_column), "salt": salt_bucket(salt_by)}
    )
    prices_by_month = (
        salted.groupBy(*OFFER_KEY, month)
        .agg(F.collect_set("salt").alias("salts"))
        .join(price_history, list(OFFER_KEY))
        .filter(
            (truncate_to_month("valid_from") <= month)
            & (valid_to.isNull() | (truncate_to_month("valid_to") >= month))
        )
        .withColumn("salt", F.explode("salts"))
    )
    key_conditions = [
        F.col(f"asked.{key}") == F.col(f"listed.{key}")
        for key in (*OFFER_KEY, "month", "salt")
    ]
    range_conditions = [
        F.col("valid_from") <= event_time,
        valid_to.isNull() | (event_time < valid_to),
    ]
    # Force a sort-merge join: Spark's broadcast size estimate ignores the rows added by salting.
    priced = salted.alias("asked").join(
        prices_by_month.hint("merge").alias("listed"),
        key_conditions + range_conditions,
        "left",
    )
    return priced.select(
        *(f"asked.{column}" for column in offers.columns),
        F.col("listed.list_price").alias(output_column),
    )


def renewal_price_audit(charges: DataFrame, price_history: DataFrame) -> DataFrame:
    """Compare each charge with the list price in effect at the time: MATCH, BELOW, ABOVE or NO_PRICE."""
    difference = F.col("amount_native") - F.col("list_price")
    outcome = (
        F.when(difference == 0, "MATCH")
        .when(difference < 0, "BELOW")
        .when(difference > 0, "ABOVE")
    )
    return with_list_price(
        with_offer(charges), price_history, "event_ts_utc", "list_price"
    ).select(
        "row_id",
        "client_code",
        *PLAN_COLUMNS,
        "currency_native",
        "amount_native",
        "list_price",
        difference.alias("difference"),
        outcome.otherwise("NO_PRICE").alias("outcome"),
    )


def price_change_exposure(charges: DataFrame, price_changes: DataFrame) -> DataFrame:
    """Return each price change with the offer's subscription count that month and the billing impact if all renew."""
    join_keys = [*OFFER_KEY, "mrr_month"]
    changes = price_changes.withColumn("mrr_month", truncate_to_month("effective_date"))
    subscription_counts = (
        with_covered_months(with_offer(charges))
        .join(changes, join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(F.count_distinct(*SUBSCRIPTION_KEY).alias("subscriptions"))
    )
    subscriptions = F.coalesce("subscriptions", F.lit(0))
    billing_change = subscriptions.cast("decimal(18,0)") * (
        F.col("current_price") - F.col("previous_price")
    )
    return changes.join(subscription_counts, join_keys, "left").select(
        *price_changes.columns,
        subscriptions.alias("subscriptions"),
        billing_change.alias("billing_change"),
    )
