-- The text of every record of every feed.
SELECT 'amadeus_lines' AS feed, row_id, file_path, landed_at, c1 AS text FROM amadeus_lines
UNION ALL SELECT 'sabre_lines', row_id, file_path, landed_at, c1 FROM sabre_lines
UNION ALL SELECT 'vueling_files', row_id, file_path, landed_at, payload FROM vueling_files
UNION ALL SELECT 'renewal_lines', row_id, file_path, landed_at, payload FROM renewal_lines
UNION ALL SELECT 'tenant_lines', row_id, file_path, landed_at, payload FROM tenant_lines
UNION ALL SELECT 'fx_lines', row_id, file_path, landed_at, payload FROM fx_lines
UNION ALL SELECT 'catalog_files', row_id, file_path, landed_at, payload FROM catalog_files
