-- Near-equal names on one departure, by exhaustive comparison.
-- DuckDB counts edits in bytes, so the letters of each pair are first renamed to single bytes.
WITH entries AS (
    SELECT DISTINCT
        flight_number, departure_date, source_system, booking_id,
        regexp_replace(passenger_name, ' (MR|MRS|MS|MISS|MSTR)$', '') AS name
    FROM current_segments
    WHERE name <> 'TBA'
)
SELECT
    flight_number, departure_date,
    a.source_system AS source_a, a.booking_id AS booking_id_a, a.name AS name_a,
    b.source_system AS source_b, b.booking_id AS booking_id_b, b.name AS name_b,
    levenshtein(
        array_to_string([chr(instr(a.name || b.name, letter)::INTEGER) FOR letter IN string_split(a.name, '')], ''),
        array_to_string([chr(instr(a.name || b.name, letter)::INTEGER) FOR letter IN string_split(b.name, '')], '')
    )::INTEGER AS distance
FROM entries AS a
JOIN entries AS b USING (flight_number, departure_date)
WHERE a.source_system < b.source_system AND distance <= 2
