-- Standardized bookings with the table and the time in which they landed.
SELECT *
FROM bookings_standardized
JOIN (
    SELECT 'Amadeus' AS source_system, 'amadeus_lines' AS feed, row_id, landed_at FROM amadeus_lines
    UNION ALL
    SELECT 'Sabre', 'sabre_lines', row_id, landed_at FROM sabre_lines
    UNION ALL
    SELECT 'Vueling', 'vueling_files', row_id, landed_at FROM vueling_files
) USING (source_system, row_id)
