-- The document files and their sizes in bytes.
SELECT feed, file_path, strlen(text) AS size_bytes
FROM landed_records
WHERE feed IN ('vueling_files', 'catalog_files') AND text <> ''
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, row_id DESC, feed DESC) = 1
