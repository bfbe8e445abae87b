-- Seats per route and month, against earlier months.
WITH months AS (
    SELECT
        origin, destination, date_trunc('month', departure_date)::DATE AS departure_month,
        count(*) FILTER (is_live) AS seats,
        count(*) FILTER (NOT is_live) AS cancelled,
        avg((status = 'XX')::INTEGER) AS cancellation_rate
    FROM current_segments
    GROUP BY ALL
)
SELECT
    now.*,
    coalesce(max(past.seats) FILTER (past.departure_month + INTERVAL 1 MONTH = now.departure_month), 0)
        AS seats_previous_month,
    coalesce(max(past.seats) FILTER (past.departure_month + INTERVAL 1 YEAR = now.departure_month), 0)
        AS seats_previous_year
FROM months AS now
JOIN months AS past ON past.origin = now.origin AND past.destination = now.destination
GROUP BY ALL
