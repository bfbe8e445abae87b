"""Deduplicate booking records and their updates to the latest state of each passenger's flight segment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.dates import epoch
from fareloom.functions.expressions import built_once
from fareloom.operators.bookings.dimensions import (
    BOOKING_KEY_COLUMNS,
    FLIGHT_KEY_COLUMNS,
)

# Reservation status codes.
CONFIRMED = ("HK", "OK")
WAITLISTED = "HL"
CANCELLED = "XX"

# The booking ID comes first because the aggregation sorts by this key and the ID is its most selective column.
SEGMENT_KEY_COLUMNS = (*BOOKING_KEY_COLUMNS, "passenger_name", *FLIGHT_KEY_COLUMNS)

_STATE_COLUMNS = ("passenger_type", "status", "class", "ticket_number")
SEGMENT_COLUMNS = (
    "source_system",
    "booking_id",
    "passenger_name",
    *FLIGHT_KEY_COLUMNS,
    "booking_created_at",
    *_STATE_COLUMNS,
    "is_live",
)


def latest_first_sort_key(*tie_breakers: Column) -> Column:
    """Build an ascending sort key that puts the latest ``landed_at`` first, then the highest ``row_id``."""
    return F.struct(
        epoch() - F.col("landed_at"), F.bitwise_not("row_id"), *tie_breakers
    )


@built_once
def _latest_state_aggregates() -> list[Column]:
    """Build the latest-state aggregates.

    Status is aggregated separately because most reports need nothing else, so Spark can prune the rest.
    """
    sort_key = latest_first_sort_key(
        F.col("passenger_type").isNull(), F.col("passenger_type")
    )
    detail_columns = (
        "passenger_type",
        "class",
        "ticket_number",
        "frequent_flyer_number",
        "row_id",
        "landed_at",
    )
    status = F.min_by("status", sort_key)
    latest = F.min_by(F.struct(*detail_columns), sort_key)
    return [
        F.min("booking_created_at").alias("booking_created_at"),
        status.alias("status"),
        (~status.eqNullSafe(CANCELLED)).alias("is_live"),
        *(latest[name].alias(name) for name in detail_columns),
    ]


def current_segments(standardized: DataFrame) -> DataFrame:
    """Return the latest state of each segment, dropping records with a null key column.

    The result keeps the latest record's ``landed_at`` and ``row_id``, so it can be merged incrementally
    with older or newer records and still match a full recompute.
    """
    return (
        standardized.dropna(subset=list(SEGMENT_KEY_COLUMNS))
        .groupBy(*SEGMENT_KEY_COLUMNS)
        .agg(*_latest_state_aggregates())
    )
