-- Rows, distinct bookings and distinct passenger names per source and directed route.
SELECT
    source_system, origin, destination, count(*) AS segments,
    count(DISTINCT booking_id) AS bookings, count(DISTINCT passenger_name) AS passengers
FROM $staging.stg_bookings
GROUP BY source_system, origin, destination
