-- Each booked departure, timed by the last published period that covers it.
SELECT
    booked.flight_number, booked.origin, booked.destination, departure_date,
    departure_date + to_minutes(departure_minute) AS departs_at, departs_at + to_minutes(duration_minutes) AS arrives_at
FROM (SELECT DISTINCT flight_number, origin, destination, departure_date FROM current_segments) AS booked
LEFT JOIN (FROM flight_schedule WHERE departure_minute BETWEEN 0 AND 1439 AND duration_minutes > 0) AS periods
    ON upper(trim(periods.flight_number)) = booked.flight_number AND upper(trim(periods.origin)) = booked.origin
    AND upper(trim(periods.destination)) = booked.destination AND departure_date BETWEEN valid_from AND valid_to
QUALIFY row_number() OVER (PARTITION BY booked ORDER BY landed_at DESC, row_id DESC) = 1
