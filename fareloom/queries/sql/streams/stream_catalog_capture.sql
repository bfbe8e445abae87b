-- The first poll to arrive with each hub and content.
SELECT poll_id, hub, fetched_at AS detected_ts, effective_date::DATE AS effective_date, sha256(content) AS content_hash
FROM valid_catalogs
QUALIFY poll_id = min(poll_id) OVER (PARTITION BY hub, content)
