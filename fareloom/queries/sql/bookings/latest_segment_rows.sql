-- The record that gives each segment its state.
SELECT * REPLACE (min(booking_created_at) OVER segment AS booking_created_at), status IS DISTINCT FROM 'XX' AS is_live
FROM landed_bookings
WHERE booking_id || passenger_name || origin || destination || flight_number || departure_date IS NOT NULL
WINDOW segment AS (
    PARTITION BY source_system, booking_id, passenger_name, origin, destination, flight_number, departure_date
)
QUALIFY row_number() OVER (segment ORDER BY landed_at DESC, row_id DESC, passenger_type NULLS LAST) = 1
