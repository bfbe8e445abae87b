-- Bookings with clean text.
SELECT
    row_id, booking_id, booking_created_at, passenger_name,
    coalesce(MAP {'A': 'ADULT', 'C': 'CHILD', 'I': 'INFANT'}[passenger_type], passenger_type) AS passenger_type,
    origin, destination, flight_number, departure_date, status, fare_basis, ticket_number, class, currency,
    price_total, source_system
FROM (
    SELECT
        row_id, booking_created_at, departure_date, price_total, source_system,
        nullif(regexp_replace(upper(trim(regexp_replace(
            COLUMNS(* EXCLUDE (row_id, booking_created_at, departure_date, price_total, source_system)), ' +', ' ', 'g'
        ), ' ')), '^NULL$', ''), '')
    FROM stg_bookings
)
