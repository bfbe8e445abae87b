-- Booking revenue shared among seats.
SELECT
    origin, destination, date_trunc('month', departure_date)::DATE AS departure_month,
    count(*) AS seats, sum(share) AS revenue_eur, sum(share) / count(*) AS revenue_per_seat
FROM (
    SELECT *, total_eur / count(*) OVER (PARTITION BY booking_id) AS share
    FROM (
        SELECT DISTINCT booking_id, passenger_name, origin, destination, flight_number, departure_date
        FROM latest_deliveries
    )
    JOIN booking_revenue_eur USING (booking_id)
    WHERE total_eur IS NOT NULL
)
GROUP BY ALL
