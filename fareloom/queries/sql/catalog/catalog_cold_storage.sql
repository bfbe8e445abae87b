-- Each archived file, hot if it is one of its hub's last two valid versions.
SELECT
    file_path AS filename, hub, if(age <= 2, 'HOT', 'COLD') AS tier, strlen(payload) AS size_bytes, sha256(payload) AS sha256
FROM archived_files
LEFT JOIN (
    SELECT row_id, row_number() OVER (
        PARTITION BY hub ORDER BY effective_date DESC NULLS FIRST, detected_ts DESC NULLS FIRST, row_id DESC
    ) AS age
    FROM stg_catalog_versions SEMI JOIN archived_files USING (row_id)
) USING (row_id)
