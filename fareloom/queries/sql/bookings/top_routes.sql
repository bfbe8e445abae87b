-- The ten busiest routes per source and month.
SELECT
    source_system, departure_month,
    (row_number() OVER (market ORDER BY seats DESC, origin, destination))::INTEGER AS route_rank,
    origin, destination, seats,
    seats / sum(seats) OVER market AS seat_share
FROM (
    SELECT
        source_system, date_trunc('month', departure_date)::DATE AS departure_month, origin, destination,
        count(*) AS seats
    FROM current_segments
    WHERE is_live
    GROUP BY ALL
)
WINDOW market AS (PARTITION BY source_system, departure_month)
QUALIFY route_rank <= 10
