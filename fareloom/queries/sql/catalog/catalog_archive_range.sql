-- The valid documents filed under the first half of 2025.
SELECT
    filename, hub,
    try_cast(regexp_extract(regexp_extract(filename, 'effective_date=([^/]*)/', 1), '^\d{4}-\d\d-\d\d$') AS DATE) AS folder_date,
    catalog_type, effective_date, detected_ts,
    (SELECT count(*) FROM stg_catalog_items WHERE row_id = versions.row_id) AS items,
    (SELECT count(*) FROM stg_catalog_prices WHERE row_id = versions.row_id) AS prices
FROM stg_catalog_versions AS versions SEMI JOIN archived_files USING (row_id)
WHERE folder_date BETWEEN '2025-01-01' AND '2025-06-30'
