-- The route summary.
SELECT
    source_system, origin, destination,
    count(*) AS segments,
    list_unique(list(booking_id))::BIGINT AS bookings,
    list_unique(list(passenger_name))::BIGINT AS passengers
FROM stg_bookings
GROUP BY ALL
