"""Booking models and traffic reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fareloom.operators.bookings import (
    dimensions,
    identity,
    journeys,
    matching,
    pricing,
    timetable,
    traffic,
)
from fareloom.operators.bookings.segments import SEGMENT_KEY_COLUMNS, SEGMENT_COLUMNS
from fareloom.operators.bookings.segments import current_segments as latest_states
from fareloom.operators.bookings.staging import BOOKING_COLUMNS
from fareloom.plans import models
from fareloom.plans.booking_merges import merge_booking_dimension, merge_segments
from fareloom.plans.build import build_bookings
from fareloom.queries import inputs
from fareloom.sources.feeds import AMADEUS, BOOKING_FEEDS, SABRE, VUELING
from fareloom.sources.scratch import materialize, new_scratch_path
from fareloom.sources.store import LandingStore
from fareloom.sources.warehouse import ANALYTICS, Warehouse


def bookings_build(spark: SparkSession, store: str) -> DataFrame:
    """Run the booking job on landed files and return its route summary."""
    landing_root = inputs.create_landing_root(spark, store, BOOKING_FEEDS)
    return build_bookings(
        spark, landing_root, new_scratch_path(spark, "warehouse")
    ).models["vw_bookings_summary"]


def amadeus_flat(spark: SparkSession, store: str) -> DataFrame:
    """Parse the Amadeus CSV feed into typed columns."""
    return inputs.load_staged_feed(spark, store, AMADEUS).drop("file_path", "landed_at")


def sabre_flat(spark: SparkSession, store: str) -> DataFrame:
    """Parse the Sabre CSV feed into typed columns, including frequent-flyer number and cabin class."""
    return inputs.load_staged_feed(spark, store, SABRE).drop("file_path", "landed_at")


def vueling_flat(spark: SparkSession, store: str) -> DataFrame:
    """Flatten the nested Vueling feed to one row per booking, passenger and flight."""
    return inputs.load_staged_feed(spark, store, VUELING).drop("file_path", "landed_at")


def stg_bookings(spark: SparkSession, store: str) -> DataFrame:
    """Write the union of the three feeds as one table at booking, passenger and flight grain."""
    staged_feeds = {
        feed: inputs.load_staged_feed(spark, store, feed) for feed in BOOKING_FEEDS
    }
    return models.write_bookings(Warehouse.temporary(spark), staged_feeds).drop(
        *models.STORAGE_COLUMNS
    )


def dim_bookings(spark: SparkSession, store: str) -> DataFrame:
    """Write the booking dimension, whose key is unique across source systems."""
    return models.write_booking_dimension(
        Warehouse.temporary(spark), inputs.bookings(spark, store)
    )


def bookings_standardized(spark: SparkSession, store: str) -> DataFrame:
    """Return the unified bookings with standardized text, nulls and passenger types."""
    return inputs.standardized_bookings(spark, store).select(*BOOKING_COLUMNS)


def current_segments(
    spark: SparkSession, store: str, cutoff: date = inputs.HALF_YEAR_CLOSE
) -> DataFrame:
    """Write each segment's latest state as of the cutoff, then upsert the records that landed since."""
    warehouse = Warehouse.temporary(spark)
    records = inputs.bookings(spark, store)
    is_before_cutoff = inputs.landed_before(cutoff)
    merge_segments(warehouse, records.filter(is_before_cutoff), f"before-{cutoff}")
    return (
        merge_segments(warehouse, records.filter(~is_before_cutoff), f"since-{cutoff}")
        .read()
        .select(*SEGMENT_COLUMNS)
    )


def dim_bookings_upsert(
    spark: SparkSession, store: str, cutoff: date = inputs.HALF_YEAR_CLOSE
) -> DataFrame:
    """Write the booking dimension as of the cutoff, then upsert the records that landed since."""
    warehouse = Warehouse.temporary(spark)
    records = inputs.bookings(spark, store)
    is_before_cutoff = inputs.landed_before(cutoff)
    merge_booking_dimension(
        warehouse, records.filter(is_before_cutoff), f"before-{cutoff}"
    )
    return merge_booking_dimension(
        warehouse, records.filter(~is_before_cutoff), f"since-{cutoff}"
    ).read()


def booking_entities(spark: SparkSession, store: str) -> DataFrame:
    """Write linked booking, passenger and flight-segment tables, and return the bookings with their counts."""
    warehouse = Warehouse.temporary(spark)
    standardized = materialize(
        inputs.standardized_bookings(spark, store).select(
            *SEGMENT_KEY_COLUMNS, "booking_created_at"
        )
    )
    parts = dimensions.booking_parts(standardized)
    saved_parts = dimensions.BookingParts(
        warehouse.write_table(ANALYTICS, "booking_passengers", parts.passengers),
        warehouse.write_table(
            ANALYTICS, "booking_flight_segments", parts.flight_segments
        ),
    )
    headers = dimensions.booking_headers(standardized, saved_parts)
    return warehouse.write_table(ANALYTICS, "booking_headers", headers).drop(
        "booking_sk"
    )


def route_summary_approx(spark: SparkSession, store: str) -> DataFrame:
    """Return the route summary with approximate booking and passenger counts, for very large feeds."""
    return traffic.route_summary_approx(inputs.bookings(spark, store))


def route_monthly_trend(spark: SparkSession, store: str) -> DataFrame:
    """Return monthly seats and cancellations per route, with month-over-month and year-over-year comparisons."""
    return traffic.route_monthly_trend(inputs.segments(spark, store))


def top_routes(spark: SparkSession, store: str) -> DataFrame:
    """Return the ten busiest routes per source system and month."""
    return traffic.top_routes(inputs.segments(spark, store))


def passenger_mix(spark: SparkSession, store: str) -> DataFrame:
    """Count seats and bookings by source, passenger type and cabin class, with all subtotals."""
    return traffic.passenger_mix(inputs.segments(spark, store))


def flight_seats_sold(spark: SparkSession, store: str) -> DataFrame:
    """Count booked seats per departure by status, across all sources."""
    return traffic.flight_seats_sold(inputs.segments(spark, store))


def booking_curve(spark: SparkSession, store: str) -> DataFrame:
    """Return each route's booking curve by lead time before departure."""
    return traffic.booking_curve(inputs.segments(spark, store))


def frequent_flyer_activity(spark: SparkSession, store: str) -> DataFrame:
    """Summarize travel per frequent flyer from Sabre, the only feed with membership numbers."""
    return traffic.frequent_flyer_activity(inputs.segments(spark, store, [SABRE]))


def airport_connections(spark: SparkSession, store: str) -> DataFrame:
    """Return reachable airport pairs in the booked network, with the minimum number of flights between them."""
    return traffic.airport_connections(inputs.segments(spark, store))


def airport_rank(spark: SparkSession, store: str) -> DataFrame:
    """Rank airports by centrality in the network of booked passenger flows."""
    return traffic.airport_rank(inputs.segments(spark, store))


def booking_revenue_eur(spark: SparkSession, store: str) -> DataFrame:
    """Return revenue in euros, with one row per priced booking."""
    standardized = inputs.standardized_bookings(spark, store, [VUELING])
    return pricing.booking_revenue(
        standardized, inputs.monthly_rates(spark, store)
    ).drop("row_id")


def route_revenue_allocation(spark: SparkSession, store: str) -> DataFrame:
    """Allocate booking revenue by route and departure month, in total and per seat."""
    standardized = materialize(inputs.standardized_bookings(spark, store, [VUELING]))
    return pricing.route_revenue_allocation(
        standardized, inputs.monthly_rates(spark, store)
    )


def cross_source_matches(spark: SparkSession, store: str) -> DataFrame:
    """Fuzzy-match passengers on the same flight across source systems, tolerating titles and minor misspellings."""
    return matching.cross_source_matches(
        inputs.standardized_bookings(spark, store).dropna(
            subset=list(SEGMENT_KEY_COLUMNS)
        )
    )


def booking_clusters(spark: SparkSession, store: str) -> DataFrame:
    """Cluster bookings across sources and rebookings by shared tickets and passengers."""
    return identity.booking_clusters(inputs.standardized_bookings(spark, store))


def traveller_identity(spark: SparkSession, store: str) -> DataFrame:
    """Resolve passenger records from all feeds to traveller identities."""
    return identity.traveller_identity(inputs.standardized_bookings(spark, store))


def route_travellers(spark: SparkSession, store: str) -> DataFrame:
    """Count resolved travellers per route, alongside the distinct name count used as a proxy."""
    standardized = materialize(inputs.standardized_bookings(spark, store))
    return identity.route_travellers(
        latest_states(standardized), identity.traveller_identity(standardized)
    )


def passenger_journeys(spark: SparkSession, store: str) -> DataFrame:
    """Chain each passenger's flights into journeys, with true origin, destination and stops."""
    return journeys.passenger_journeys(inputs.segments(spark, store))


def origin_destination_demand(spark: SparkSession, store: str) -> DataFrame:
    """Return demand by true origin and destination, with the share of connecting traffic."""
    return journeys.origin_destination_demand(passenger_journeys(spark, store))


def connecting_airports(spark: SparkSession, store: str) -> DataFrame:
    """Return the airports where passengers connect and the markets served through each."""
    return journeys.connecting_airports(passenger_journeys(spark, store))


def flight_times(spark: SparkSession, store: str) -> DataFrame:
    """Return each booked flight's departure and arrival times from the latest published timetable."""
    return timetable.flight_times(
        inputs.segments(spark, store), _load_timetable_periods(spark, store)
    )


def missed_connections(spark: SparkSession, store: str) -> DataFrame:
    """Find booked connections that the timetable makes too short or impossible, with the passengers to rebook."""
    return timetable.missed_connections(
        journeys.booked_connections(inputs.segments(spark, store)),
        _load_timetable_periods(spark, store),
    )


def _load_timetable_periods(spark: SparkSession, store: str) -> DataFrame:
    return timetable.timetable_periods(LandingStore(spark, store).schedule())
