-- Travel per membership number.
WITH flown AS (
    SELECT
        upper(trim(regexp_replace(sent.frequent_flyer_number, ' +', ' ', 'g'), ' ')) AS member,
        booking_id, segment.origin, departure_date
    FROM latest_segment_rows AS segment
    JOIN sabre_flat AS sent USING (row_id)
    WHERE source_system = 'Sabre' AND is_live AND member NOT IN ('', 'NULL')
)
SELECT
    member AS frequent_flyer_number,
    count(*) AS segments,
    count(DISTINCT booking_id) AS bookings,
    min(departure_date) AS first_departure,
    max(departure_date) AS last_departure,
    first(origin ORDER BY from_origin DESC, origin) AS top_origin,
    nullif(max(gap), 0)::INTEGER AS longest_gap_days
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY member, origin) AS from_origin,
        departure_date - lag(departure_date) OVER (PARTITION BY member ORDER BY departure_date) AS gap
    FROM flown
)
GROUP BY member
