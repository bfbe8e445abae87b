"""Chaining flight segments into journeys to find each passenger's true origin and destination."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareloom.operators.bookings.dimensions import BOOKING_KEY_COLUMNS
from fareloom.operators.bookings.traffic import ROUTE_KEY_COLUMNS

PASSENGER_KEY_COLUMNS = (*BOOKING_KEY_COLUMNS, "passenger_name")


def _build_legs(segments: DataFrame) -> DataFrame:
    """Return each passenger's distinct live routes per day, as a ``leg`` struct that sorts in travel order.

    The feeds have no departure times, so same-day legs are ordered by connectivity: a leg with no inbound
    leg sorts first, and one with no onward leg sorts last. Legs are deduplicated before repartitioning,
    so the rows per passenger are bounded by the number of dates and routes, not by the size of the feeds.
    """
    routes = segments.filter("is_live").groupBy(
        *PASSENGER_KEY_COLUMNS, "departure_date", *ROUTE_KEY_COLUMNS
    )
    legs = routes.agg(F.min("flight_number").alias("flight_number")).repartition(
        *PASSENGER_KEY_COLUMNS
    )
    day_window = Window.partitionBy(*PASSENGER_KEY_COLUMNS, "departure_date")
    has_inbound = F.array_contains(
        F.collect_set("destination").over(day_window), F.col("origin")
    )
    is_final = ~F.array_contains(
        F.collect_set("origin").over(day_window), F.col("destination")
    )
    leg = F.struct(
        "departure_date",
        has_inbound.alias("is_fed"),
        is_final.alias("is_final"),
        *ROUTE_KEY_COLUMNS,
        "flight_number"
    )
    return legs.select(*PASSENGER_KEY_COLUMNS, leg.alias("leg"))


def _chain_connecting_legs(legs: DataFrame, max_layover_days: int) -> DataFrame:
    """Sessionize each passenger's legs into chains of consecutive connecting legs."""
    passenger_window = Window.partitionBy(*PASSENGER_KEY_COLUMNS).orderBy("leg")
    leg = F.col("leg")
    prev_leg = F.lag("leg").over(passenger_window)
    is_connection = (
        (prev_leg["destination"] == leg["origin"])
        & (prev_leg["origin"] != leg["destination"])
        & (
            F.datediff(leg["departure_date"], prev_leg["departure_date"])
            <= max_layover_days
        )
    )
    return (
        legs.withColumn("sets_out", ~F.coalesce(is_connection, F.lit(False)))
        .withColumn("run", F.count_if("sets_out").over(passenger_window))
        .groupBy(*PASSENGER_KEY_COLUMNS, "run")
        .agg(F.sort_array(F.collect_list(leg)).alias("chain"))
    )


def _split_round_trip(chain: Column) -> Column:
    """Return an array of journeys: the chain's two halves if it is a round trip, otherwise the whole chain."""
    num_legs = F.size(chain)
    midpoint = F.ceil(num_legs / 2).cast("int")
    is_round_trip = (num_legs > 1) & (
        F.element_at(chain, 1)["origin"] == F.element_at(chain, -1)["destination"]
    )
    return F.when(
        is_round_trip,
        F.array(F.slice(chain, 1, midpoint), F.slice(chain, midpoint + 1, num_legs)),
    ).otherwise(F.array(chain))


def passenger_journeys(segments: DataFrame, max_layover_days: int = 1) -> DataFrame:
    """Return one row per booking, passenger and journey, with its true origin, destination and connecting airports.

    A leg continues a journey if it departs from the previous leg's destination within the layover limit and does not
    return to that leg's origin. A round trip is split into outbound and return. Every leg is in exactly one journey.
    """
    journeys = (
        _chain_connecting_legs(_build_legs(segments), max_layover_days)
        .withColumn("chain", F.explode(_split_round_trip(F.col("chain"))))
        .withColumn(
            "journey",
            F.row_number().over(
                Window.partitionBy(*PASSENGER_KEY_COLUMNS).orderBy("chain")
            ),
        )
    )
    first_leg = F.element_at("chain", 1)
    last_leg = F.element_at("chain", -1)
    stops = F.slice("chain.origin", 2, F.size("chain"))
    return journeys.select(
        "source_system",
        "booking_id",
        "passenger_name",
        "journey",
        first_leg["origin"].alias("origin"),
        last_leg["destination"].alias("destination"),
        first_leg["departure_date"].alias("departure_date"),
        last_leg["departure_date"].alias("last_leg_date"),
        F.size("chain").alias("legs"),
        F.when(F.size("chain") > 1, F.array_join(stops, ",")).alias("via"),
    )


def booked_connections(segments: DataFrame, max_layover_days: int = 1) -> DataFrame:
    """Count the ``passengers`` on each pair of consecutive ``inbound`` and ``onward`` legs within a journey."""
    journeys = _chain_connecting_legs(_build_legs(segments), max_layover_days).select(
        F.explode(_split_round_trip(F.col("chain"))).alias("chain")
    )
    legs = F.transform("chain", lambda leg: leg.dropFields("is_fed", "is_final"))
    num_connections = F.size("chain") - 1
    pairs = F.arrays_zip(
        F.slice(legs, 1, num_connections).alias("inbound"),
        F.slice(legs, 2, num_connections).alias("onward"),
    )
    return (
        journeys.select(F.inline(pairs))
        .groupBy("inbound", "onward")
        .agg(F.count("*").alias("passengers"))
    )


def origin_destination_demand(journeys: DataFrame) -> DataFrame:
    """Count total and connecting journeys per true origin and destination, and find the most common connecting route."""
    return journeys.groupBy(*ROUTE_KEY_COLUMNS).agg(
        F.count("*").alias("journeys"),
        F.count("via").alias("connecting_journeys"),
        F.mode("via", deterministic=True).alias("top_via"),
    )


def connecting_airports(journeys: DataFrame) -> DataFrame:
    """Count passenger connections and distinct origin-destination markets per connecting airport."""
    return (
        journeys.select(
            *ROUTE_KEY_COLUMNS, F.explode(F.split("via", ",")).alias("airport")
        )
        .groupBy("airport")
        .agg(
            F.count("*").alias("connections"),
            F.count_distinct(*ROUTE_KEY_COLUMNS).alias("markets"),
        )
    )
