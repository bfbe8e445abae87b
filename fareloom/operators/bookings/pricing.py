"""Booking prices in euros. The total repeats on every row of a booking, so never sum it across those rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareloom.functions.dates import truncate_to_month
from fareloom.operators.bookings.dimensions import FLIGHT_KEY_COLUMNS
from fareloom.operators.bookings.segments import latest_first_sort_key
from fareloom.operators.bookings.traffic import ROUTE_KEY_COLUMNS, departure_month
from fareloom.operators.revenue.fx import with_monthly_rate

# The only source system whose feed includes prices.
PRICED_SYSTEM = "Vueling"


def filter_priced_rows(standardized: DataFrame) -> DataFrame:
    """Return rows from the priced feed that have a non-null booking ID."""
    return standardized.filter(
        (F.col("source_system") == PRICED_SYSTEM) & F.col("booking_id").isNotNull()
    )


def booking_revenue(standardized: DataFrame, monthly_rates: DataFrame) -> DataFrame:
    """Convert each booking's latest price to euros at the booking month's rate. ``row_id`` is its latest file."""
    price = F.col("price_total")
    currency = F.col("currency")
    sort_key = latest_first_sort_key(
        price.isNull(), -price, currency.isNull(), currency
    )
    bookings = (
        filter_priced_rows(standardized)
        .groupBy("booking_id")
        .agg(
            F.min(truncate_to_month("booking_created_at")).alias("booking_month"),
            F.min_by(F.struct("row_id", currency, price), sort_key).alias("latest"),
        )
        .select("booking_id", "booking_month", "latest.*")
        .withColumn("price_total", price.try_cast("decimal(18,2)"))
    )
    with_rates = with_monthly_rate(
        bookings, monthly_rates, "currency", "booking_month", "rate"
    )
    return with_rates.withColumn(
        "total_eur", (price * F.col("rate")).try_cast("decimal(18,2)")
    ).drop("rate")


def route_revenue_allocation(
    standardized: DataFrame, monthly_rates: DataFrame
) -> DataFrame:
    """Allocate each booking's revenue equally to the seats in its latest file, then aggregate by route and month.

    Each join key and window partition covers a single source file, which bounds its size.
    """
    join_keys = ["booking_id", "row_id"]
    totals = (
        booking_revenue(standardized, monthly_rates)
        .dropna(subset="total_eur")
        .select(*join_keys, "total_eur")
    )
    seats = (
        filter_priced_rows(standardized)
        .select(*join_keys, "passenger_name", *FLIGHT_KEY_COLUMNS)
        .join(totals, join_keys)
        .distinct()
    )
    seat_revenue = F.col("total_eur").cast("double") / F.count("*").over(
        Window.partitionBy(*join_keys)
    )
    return (
        seats.withColumn("share", seat_revenue)
        .groupBy(*ROUTE_KEY_COLUMNS, departure_month())
        .agg(
            F.count("*").alias("seats"),
            F.sum("share").alias("revenue_eur"),
            F.avg("share").alias("revenue_per_seat"),
        )
    )
