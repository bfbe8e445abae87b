-- One row per booking, passenger and flight without an unreadable value. A file is read as the first of two
-- elements, the second being its own hash, so that one with anything after its array gives no rows.
SELECT
    row_id, booking.booking_reference, creation_date, passenger.name AS pax_name, passenger.type AS pax_type,
    flight.origin AS dep_stn, flight.destination AS arr_stn, flight.flight_number AS flight_num, dep_date,
    booking.price.currency, price_total
FROM $raw.vueling_files
LATERAL VIEW explode(array(
    try_parse_json('[' || regexp_replace(payload, r'$up_to_fraction', '$$1"$$2"') || ',' || string(xxhash64(payload)) || ']')
)) AS sealed
LATERAL VIEW explode(if(
    try_variant_get(sealed, '$$[1]', 'string') = string(xxhash64(payload)), try_variant_get(sealed, '$$[0]', '$vueling_schema'), NULL
)) AS booking
LATERAL VIEW explode(booking.flights) AS flight
LATERAL VIEW inline(array(struct(
    try_cast(regexp_extract(booking.created_at, r'$iso_time') AS TIMESTAMP_NTZ),
    try_cast(if(flight.departure_date RLIKE r'\A$date\z', flight.departure_date, NULL) AS DATE),
    try_cast(if(booking.price.total RLIKE r'\A$number\z', booking.price.total, NULL) AS DOUBLE)
))) AS creation_date, dep_date, price_total
LATERAL VIEW explode(booking.passengers) AS passenger
WHERE (booking.created_at IS NULL) = (creation_date IS NULL)
    AND (flight.departure_date IS NULL) = (dep_date IS NULL)
    AND (booking.price.total IS NULL) = (price_total IS NULL)
