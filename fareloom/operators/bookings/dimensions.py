"""Booking-level tables: the booking dimension and the linked booking, passenger and flight tables."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOOKING_KEY_COLUMNS = ("booking_id", "source_system")
FLIGHT_KEY_COLUMNS = ("origin", "destination", "flight_number", "departure_date")


def booking_key() -> Column:
    """Build a booking key that is unique across source systems, like ``Sabre|ABC123``; null if the booking id is null."""
    return F.concat("source_system", F.lit("|"), "booking_id")


def _booking_sk() -> Column:
    return F.md5(booking_key()).alias("booking_sk")


def _earliest_created_at() -> Column:
    return F.min("booking_created_at").alias("booking_created_at")


def booking_dimension(bookings: DataFrame) -> DataFrame:
    """Return one row per booking and source system, with a surrogate key and one of its routes as a label."""
    per_booking = bookings.groupBy(*BOOKING_KEY_COLUMNS).agg(
        _earliest_created_at(), F.max(F.struct("origin", "destination")).alias("route")
    )
    return per_booking.select(
        *BOOKING_KEY_COLUMNS,
        _booking_sk(),
        "booking_created_at",
        F.col("route.origin").alias("any_origin"),
        F.col("route.destination").alias("any_destination"),
    )


def booking_activity(records: DataFrame) -> DataFrame:
    """Aggregate a batch of records per booking: creation time, row count, and first and last ingestion times."""
    row_activity = records.dropna(subset="booking_id").withColumns(
        {
            "segment_rows": F.lit(1),
            "first_landed_at": F.col("landed_at"),
            "last_landed_at": F.col("landed_at"),
        }
    )
    return combine_booking_activity(row_activity)


def combine_booking_activity(activity: DataFrame) -> DataFrame:
    """Merge the ``booking_activity`` of any number of batches."""
    totals = activity.groupBy(*BOOKING_KEY_COLUMNS).agg(
        _earliest_created_at(),
        F.sum("segment_rows").alias("segment_rows"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
    )
    return totals.select(
        *BOOKING_KEY_COLUMNS, _booking_sk(), *totals.columns[len(BOOKING_KEY_COLUMNS) :]
    )


class BookingParts(NamedTuple):
    """The passenger and flight segment child tables. Each row references its booking by ``booking_sk``."""

    passengers: DataFrame
    flight_segments: DataFrame


def booking_parts(standardized: DataFrame) -> BookingParts:
    """Extract each booking's distinct passengers and fully populated flight segments, with deterministic surrogate keys."""

    def build_child_table(key_name: str, *columns: str) -> DataFrame:
        rows = standardized.select(*BOOKING_KEY_COLUMNS, *columns).dropna().distinct()
        return rows.select(
            F.md5(F.to_json(F.struct(*rows.columns))).alias(key_name),
            _booking_sk(),
            *rows.columns,
        )

    return BookingParts(
        build_child_table("passenger_sk", "passenger_name"),
        build_child_table("flight_segment_sk", *FLIGHT_KEY_COLUMNS),
    )


def booking_headers(standardized: DataFrame, parts: BookingParts) -> DataFrame:
    """Return one row per booking, with its passenger and segment counts and its first and last departure dates."""
    combined = (
        standardized.dropna(subset="booking_id")
        .select(*BOOKING_KEY_COLUMNS, "booking_created_at")
        .unionByName(
            parts.passengers.select(*BOOKING_KEY_COLUMNS, "passenger_name"),
            allowMissingColumns=True,
        )
        .unionByName(
            parts.flight_segments.select(*BOOKING_KEY_COLUMNS, "departure_date"),
            allowMissingColumns=True,
        )
    )
    headers = combined.groupBy("source_system", "booking_id").agg(
        _earliest_created_at(),
        F.count("passenger_name").alias("passengers"),
        F.count("departure_date").alias("flight_segments"),
        F.min("departure_date").alias("first_departure"),
        F.max("departure_date").alias("last_departure"),
    )
    return headers.select(_booking_sk(), *headers.columns)
