-- Amadeus records whose creation time and departure date are real.
SELECT
    row_id, f[1] AS record_locator, try_cast(f[2] AS TIMESTAMP) AS creation_date, f[3] AS pax_type,
    f[4] AS pax_name, f[5] AS dep_stn, f[6] AS arr_stn, f[7] AS flight_num, try_cast(f[8] AS DATE) AS dep_date,
    f[9] AS booking_sts, f[10] AS fare_basis, f[11] AS tkt_number
FROM (SELECT row_id, string_split(c1 || repeat(',', 10), ',') AS f FROM amadeus_lines)
WHERE strftime(creation_date, '%Y-%m-%d %H:%M:%S') = f[2] AND strftime(dep_date, '%Y-%m-%d') = f[8]
