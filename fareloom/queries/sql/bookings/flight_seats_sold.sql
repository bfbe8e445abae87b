-- Seats per departure by status.
SELECT
    flight_number, departure_date, origin, destination,
    count(*) FILTER (status IN ('HK', 'OK')) AS confirmed,
    count(*) FILTER (status = 'HL') AS waitlisted,
    count(*) FILTER (status = 'XX') AS cancelled,
    count(*) - confirmed - waitlisted - cancelled AS unstated,
    count(DISTINCT booking) FILTER (is_live) AS live_bookings,
    coalesce(list_max(map_values(histogram(booking) FILTER (is_live))), 0)::BIGINT AS largest_party
FROM (SELECT *, source_system || '|' || booking_id AS booking FROM current_segments)
GROUP BY flight_number, departure_date, origin, destination
