-- What any sequence of merges must end in.
SELECT
    booking_id, source_system, booking_sk, dimension.booking_created_at,
    count(*) AS segment_rows, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM stg_bookings
JOIN dim_bookings AS dimension USING (booking_id, source_system)
JOIN (SELECT DISTINCT source_system, row_id, landed_at FROM landed_bookings) USING (source_system, row_id)
GROUP BY ALL
