-- Bookings with the number of their passengers and complete flights.
SELECT
    source_system, booking_id,
    min(booking_created_at) AS booking_created_at,
    count(DISTINCT passenger_name) AS passengers,
    count(DISTINCT (origin, destination, flight_number, departure_date)) FILTER (is_complete) AS flight_segments,
    min(departure_date) FILTER (is_complete) AS first_departure,
    max(departure_date) FILTER (is_complete) AS last_departure
FROM (
    SELECT *, origin || destination || flight_number || departure_date IS NOT NULL AS is_complete
    FROM bookings_standardized
)
WHERE booking_id IS NOT NULL
GROUP BY ALL
