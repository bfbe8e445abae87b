-- Seats by days booked ahead.
SELECT
    *,
    (sum(seats) OVER (route ORDER BY days_before DESC))::BIGINT AS seats_so_far,
    seats_so_far / sum(seats) OVER route AS share_so_far
FROM (
    SELECT origin, destination, (departure_date - booking_created_at::DATE)::INTEGER AS days_before, count(*) AS seats
    FROM current_segments
    WHERE is_live AND days_before >= 0
    GROUP BY ALL
)
WINDOW route AS (PARTITION BY origin, destination)
