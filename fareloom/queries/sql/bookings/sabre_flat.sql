-- Sabre records whose creation time and departure date are real.
SELECT
    row_id, f[1] AS pnr, try_cast(f[2] AS TIMESTAMP) AS create_date_utc, f[3] AS passenger_name,
    f[4] AS frequent_flyer_number, f[5] AS origin, f[6] AS destination, f[7] AS flight_number,
    try_cast(f[8] AS DATE) AS departuredate, f[9] AS status, f[10] AS class, f[11] AS ticketnumber
FROM (SELECT row_id, string_split(c1 || repeat(',', 10), ',') AS f FROM sabre_lines)
WHERE strftime(create_date_utc, '%Y-%m-%d %H:%M:%S') = f[2] AND strftime(departuredate, '%Y-%m-%d') = f[8]
