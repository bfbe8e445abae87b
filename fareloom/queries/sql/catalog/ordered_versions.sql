-- Versions with their predecessor, and their age: 1 for the current one.
SELECT
    *,
    lag(row_id) OVER in_order AS previous_row_id,
    count(*) OVER (PARTITION BY hub) - row_number() OVER in_order + 1 AS age
FROM stg_catalog_versions
WINDOW in_order AS (PARTITION BY hub ORDER BY effective_date NULLS LAST, detected_ts NULLS LAST, row_id)
