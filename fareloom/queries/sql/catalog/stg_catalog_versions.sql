-- One row per valid archived document.
SELECT
    row_id, hub, content ->> 'type' AS catalog_type, effective_date, md5(content) AS catalog_hash,
    file_path AS filename,
    try_cast(
        regexp_extract(detected, '^(\d{4}-\d\d-\d\d(T[\d:.]+)?)(Z|[+-][\d:]+)?$', 1) AS TIMESTAMP
    ) AS detected_ts
FROM (SELECT *, replace(regexp_extract(file_path, 'ts=([^/]*)/', 1), '%3A', ':') AS detected FROM valid_catalogs)
WHERE row_id IS NOT NULL
