-- Seats and bookings with every subtotal.
SELECT
    grouping(source_system, passenger_type, class)::INTEGER AS rolled_up,
    source_system, passenger_type, class,
    count(*) AS seats,
    count(DISTINCT (source_system, booking_id)) AS bookings
FROM current_segments
WHERE is_live
GROUP BY CUBE (source_system, passenger_type, class)
HAVING seats > 0
