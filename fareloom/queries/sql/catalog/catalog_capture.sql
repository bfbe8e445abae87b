-- The earliest poll of each hub and content.
SELECT poll_id, hub, fetched_at AS detected_ts, effective_date::DATE AS effective_date, sha256(content) AS content_hash
FROM valid_catalogs
WHERE poll_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hub, content ORDER BY fetched_at, poll_id) = 1
