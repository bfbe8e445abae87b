-- The three feeds in shared columns.
SELECT *
FROM (
    SELECT
        row_id, record_locator, creation_date, pax_name, pax_type, dep_stn, arr_stn, flight_num, dep_date,
        booking_sts, fare_basis, tkt_number, NULL, NULL, NULL, 'Amadeus'
    FROM amadeus_flat
    UNION ALL
    SELECT
        row_id, pnr, create_date_utc, passenger_name, NULL, origin, destination, flight_number, departuredate,
        status, NULL, ticketnumber, class, NULL, NULL, 'Sabre'
    FROM sabre_flat
    UNION ALL
    SELECT * EXCLUDE (currency, price_total), NULL, NULL, NULL, NULL, currency, price_total, 'Vueling'
    FROM vueling_flat
) AS unified (
    row_id, booking_id, booking_created_at, passenger_name, passenger_type, origin, destination, flight_number,
    departure_date, status, fare_basis, ticket_number, class, currency, price_total, source_system
)
