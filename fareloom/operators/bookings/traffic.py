"""Traffic reports by route, flight and traveller.

Reports aggregate before ranking or computing running totals, so windows run over routes and days, not seats.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareloom.functions.dates import month_index, truncate_to_month
from fareloom.functions.sketches import distinct_estimate, distinct_sketch
from fareloom.operators import graphs
from fareloom.operators.bookings.dimensions import BOOKING_KEY_COLUMNS
from fareloom.operators.bookings.segments import CANCELLED, CONFIRMED, WAITLISTED

ROUTE_KEY_COLUMNS = ("origin", "destination")


def departure_month() -> Column:
    """Return the departure date truncated to the first day of the month."""
    return truncate_to_month("departure_date").alias("departure_month")


def route_summary(bookings: DataFrame) -> DataFrame:
    """Count rows, distinct bookings and distinct passenger names per source and directed route."""
    return bookings.groupBy("source_system", *ROUTE_KEY_COLUMNS).agg(
        F.count("*").alias("segments"),
        F.count_distinct("booking_id").alias("bookings"),
        F.count_distinct("passenger_name").alias("passengers"),
    )


def route_summary_approx(bookings: DataFrame) -> DataFrame:
    """Summarize routes with approximate distinct counts, shuffling only small per-route sketches."""
    return bookings.groupBy("source_system", *ROUTE_KEY_COLUMNS).agg(
        F.count("*").alias("segments"),
        distinct_estimate(distinct_sketch(F.col("booking_id"))).alias("bookings"),
        distinct_estimate(distinct_sketch(F.col("passenger_name"))).alias("passengers"),
    )


def route_monthly_trend(segments: DataFrame) -> DataFrame:
    """Count seats and cancellations per route and month, with the seat counts one month and one year earlier.

    The cancellation rate excludes segments with a null status, since one feed never reports a status.
    """
    cancelled = F.count_if(~F.col("is_live"))
    monthly = segments.groupBy(*ROUTE_KEY_COLUMNS, departure_month()).agg(
        F.count_if("is_live").alias("seats"),
        cancelled.alias("cancelled"),
        F.try_divide(cancelled, F.count("status")).alias("cancellation_rate"),
    )
    route_window = Window.partitionBy(*ROUTE_KEY_COLUMNS).orderBy(
        month_index("departure_month")
    )

    def lag_seats(months_back: int) -> Column:
        return F.coalesce(
            F.sum("seats").over(route_window.rangeBetween(-months_back, -months_back)),
            F.lit(0),
        )

    return monthly.withColumns(
        {"seats_previous_month": lag_seats(1), "seats_previous_year": lag_seats(12)}
    )


def top_routes(segments: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` routes by live seats per source and month, with each route's share of the total."""
    seats = (
        segments.filter("is_live")
        .groupBy("source_system", departure_month(), *ROUTE_KEY_COLUMNS)
        .count()
    )
    source_month_window = Window.partitionBy("source_system", "departure_month")
    ranked = seats.select(
        "source_system",
        "departure_month",
        F.row_number()
        .over(source_month_window.orderBy(F.desc("count"), *ROUTE_KEY_COLUMNS))
        .alias("route_rank"),
        *ROUTE_KEY_COLUMNS,
        F.col("count").alias("seats"),
        (F.col("count") / F.sum("count").over(source_month_window)).alias("seat_share"),
    )
    return ranked.filter(F.col("route_rank") <= top_n)


def passenger_mix(segments: DataFrame) -> DataFrame:
    """Count live seats and distinct bookings by source, passenger type and class, including all subtotals.

    ``rolled_up`` is a bitmask of the aggregated dimensions: 4, 2 and 1 respectively. A booking has one
    source, so counts are additive across sources and the expensive distinct count covers only half the cube.
    """
    dimensions = ("passenger_type", "class")
    grouping_sets = [
        ("source_system", *subset)
        for subset in (dimensions, dimensions[:1], dimensions[1:], ())
    ]
    per_source = (
        segments.filter("is_live")
        .groupingSets(grouping_sets, "source_system", *dimensions)
        .agg(
            F.grouping_id().alias("level"),
            F.count("*").alias("seats"),
            F.count_distinct("booking_id").alias("bookings"),
        )
    )
    group_keys = ("level", *dimensions)
    cube = per_source.groupingSets(
        [("source_system", *group_keys), group_keys], "source_system", *group_keys
    ).agg(
        (4 * F.grouping("source_system") + F.col("level"))
        .cast("int")
        .alias("rolled_up"),
        F.sum("seats").alias("seats"),
        F.sum("bookings").alias("bookings"),
    )
    return cube.select("rolled_up", "source_system", *dimensions, "seats", "bookings")


def flight_seats_sold(segments: DataFrame) -> DataFrame:
    """Count seats per departure by latest status, with the live booking count and largest party size."""
    departure_keys = ("flight_number", "departure_date", *ROUTE_KEY_COLUMNS)
    status = F.col("status")
    status_conditions = {
        "confirmed": status.isin(*CONFIRMED),
        "waitlisted": status == WAITLISTED,
        "cancelled": status == CANCELLED,
        "unstated": status.isNull() | ~status.isin(*CONFIRMED, WAITLISTED, CANCELLED),
    }
    per_booking = segments.groupBy(*departure_keys, *BOOKING_KEY_COLUMNS).agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in status_conditions.items()
        ),
        F.count_if("is_live").alias("party"),
    )
    return per_booking.groupBy(*departure_keys).agg(
        *(F.sum(name).alias(name) for name in status_conditions),
        F.count_if(F.col("party") > 0).alias("live_bookings"),
        F.max("party").alias("largest_party"),
    )


def booking_curve(segments: DataFrame) -> DataFrame:
    """Compute daily and cumulative live seats per route by days between booking and departure."""
    days_before = F.datediff("departure_date", F.col("booking_created_at").cast("date"))
    daily = (
        segments.filter(F.col("is_live") & (days_before >= 0))
        .groupBy(*ROUTE_KEY_COLUMNS, days_before.alias("days_before"))
        .agg(F.count("*").alias("seats"))
    )
    route_window = Window.partitionBy(*ROUTE_KEY_COLUMNS)
    running_total = F.sum("seats").over(route_window.orderBy(F.desc("days_before")))
    return daily.withColumns(
        {
            "seats_so_far": running_total,
            "share_so_far": running_total / F.sum("seats").over(route_window),
        }
    )


def frequent_flyer_activity(segments: DataFrame) -> DataFrame:
    """Summarize live segments per member. Only each member's distinct dates and airports are held in memory."""
    members = (
        segments.filter(F.col("is_live") & F.col("frequent_flyer_number").isNotNull())
        .groupBy("frequent_flyer_number")
        .agg(
            F.count("*").alias("segments"),
            F.count_distinct("booking_id").alias("bookings"),
            F.min("departure_date").alias("first_departure"),
            F.max("departure_date").alias("last_departure"),
            F.mode("origin", deterministic=True).alias("top_origin"),
            F.sort_array(F.collect_set("departure_date")).alias("days"),
        )
    )
    gaps = F.zip_with(F.slice("days", 2, F.size("days")), "days", F.datediff)
    return members.withColumn("longest_gap_days", F.array_max(gaps)).drop("days")


def _weighted_route_edges(segments: DataFrame) -> DataFrame:
    live_segments = segments.filter(
        F.col("is_live") & (F.col("origin") != F.col("destination"))
    )
    return live_segments.groupBy(*ROUTE_KEY_COLUMNS).agg(F.count("*").alias("weight"))


def airport_connections(segments: DataFrame) -> DataFrame:
    """Return all airport pairs connected by booked routes, with the minimum flight count and first stop."""
    return graphs.shortest_paths(_weighted_route_edges(segments))


def airport_rank(segments: DataFrame) -> DataFrame:
    """Compute each airport's PageRank, weighting routes by booked passengers."""
    return graphs.pagerank(_weighted_route_edges(segments)).toDF(
        "airport", "departures", "score"
    )
