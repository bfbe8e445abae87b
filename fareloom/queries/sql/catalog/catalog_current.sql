-- Each hub's last version.
SELECT hub, row_id, catalog_type, effective_date, catalog_hash, filename, detected_ts, 1 AS rn
FROM ordered_versions
WHERE age = 1
