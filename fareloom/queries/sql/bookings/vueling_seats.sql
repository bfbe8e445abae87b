-- Every booking, passenger and flight in the Vueling files, and whether its values are readable.
WITH bookings AS (
    SELECT row_id, unnest(json_extract(CASE WHEN json_valid(payload) THEN payload END, '$[*]')) AS booking
    FROM vueling_files
),
seats AS (
    SELECT *, unnest(json_extract(booking, '$.flights[*]')) AS flight
    FROM (SELECT *, unnest(json_extract(booking, '$.passengers[*]')) AS passenger FROM bookings)
)
SELECT
    row_id,
    booking ->> 'booking_reference' AS booking_reference,
    try_cast(
        regexp_extract(booking ->> 'created_at', '^(\d{4}-\d\d-\d\d(T[\d:.]+)?)(Z|[+-][\d:]+)?$', 1) AS TIMESTAMP
    ) AS creation_date,
    passenger ->> 'name' AS pax_name,
    passenger ->> 'type' AS pax_type,
    flight ->> 'origin' AS dep_stn,
    flight ->> 'destination' AS arr_stn,
    flight ->> 'flight_number' AS flight_num,
    try_cast(regexp_extract(flight ->> 'departure_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS dep_date,
    booking ->> '$.price.currency' AS currency,
    try_cast(regexp_extract(booking ->> '$.price.total', '^[-+.\deE]+$') AS DOUBLE) AS price_total,
    [creation_date IS NULL, dep_date IS NULL, price_total IS NULL] = [
        (booking ->> 'created_at') IS NULL, (flight ->> 'departure_date') IS NULL, (booking ->> '$.price.total') IS NULL
    ] AS is_readable
FROM seats
