"""Prediction queries, run as of a historical date so they can be backtested against actual outcomes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fareloom.operators.bookings.segments import current_segments
from fareloom.operators.catalog.changes import catalog_price_history
from fareloom.predictions import (
    booking_prices,
    cancellations,
    churn,
    demand,
    payment_failures,
    price_response,
)
from fareloom.queries import inputs
from fareloom.sources.feeds import AMADEUS, SABRE
from fareloom.sources.scratch import materialize, new_scratch_path


def renewal_failure_model(
    spark: SparkSession, store: str, cutoff: date = inputs.HALF_YEAR_CLOSE
) -> DataFrame:
    """Predict the failure probability of each payment attempt on or after the cutoff."""
    return payment_failures.score_attempts(
        inputs.events(spark, store), cutoff, new_scratch_path(spark, "model")
    )


def churn_model(
    spark: SparkSession, store: str, month: date = date(2025, 9, 1)
) -> DataFrame:
    """Predict the probability that each subscription active in ``month`` has churned three months later."""
    events = materialize(inputs.events(spark, store).select(*churn.INPUT_COLUMNS))
    return churn.score_subscriptions(
        events, inputs.clients(spark, store), month, new_scratch_path(spark, "model")
    )


def cancellation_model(
    spark: SparkSession, store: str, cutoff: date = inputs.HALF_YEAR_CLOSE
) -> DataFrame:
    """Predict the cancellation probability of each booking first delivered on or after the cutoff."""
    bookings = inputs.standardized_bookings(spark, store, [AMADEUS, SABRE])
    return cancellations.score_bookings(
        bookings, cutoff, new_scratch_path(spark, "model")
    )


def booking_price_model(
    spark: SparkSession, store: str, cutoff: date = inputs.HALF_YEAR_CLOSE
) -> DataFrame:
    """Estimate the price of every booking, including those from the two feeds without prices."""
    bookings = materialize(
        inputs.standardized_bookings(spark, store).select(*booking_prices.INPUT_COLUMNS)
    )
    return booking_prices.estimate_prices(
        bookings,
        inputs.monthly_rates(spark, store),
        cutoff,
        new_scratch_path(spark, "model"),
    )


def route_demand_forecast(
    spark: SparkSession, store: str, first_month: date = date(2025, 10, 1)
) -> DataFrame:
    """Forecast three months of seat demand per route, using records that landed before ``first_month``."""
    bookings = materialize(
        inputs.standardized_bookings(spark, store).drop(
            "fare_basis", "currency", "price_total"
        )
    )
    as_of_segments = current_segments(
        bookings.filter(inputs.landed_before(first_month))
    )
    return demand.with_actual_seats(
        demand.forecast_route_demand(as_of_segments, first_month),
        current_segments(bookings),
    )


def price_response_model(spark: SparkSession, store: str) -> DataFrame:
    """Estimate the effect of list price increases on churn, by tenant and plan."""
    charges, price_history = inputs.charges_and_price_report(
        spark, store, catalog_price_history
    )
    return price_response.price_response(
        price_response.renewal_decisions(charges, price_history)
    )
