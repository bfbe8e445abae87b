-- The latest state of each segment.
SELECT
    source_system, booking_id, passenger_name, origin, destination, flight_number, departure_date,
    booking_created_at, passenger_type, status, class, ticket_number, is_live
FROM latest_segment_rows
