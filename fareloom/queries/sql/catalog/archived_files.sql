-- The delivery that each path of the archive ends up holding.
SELECT * FROM catalog_files
WHERE payload <> ''
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, row_id DESC) = 1
