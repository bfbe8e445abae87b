-- Every record that is not wholly accepted.
WITH sound AS (
    SELECT 'amadeus_lines' AS feed, row_id FROM amadeus_flat
    UNION ALL SELECT 'sabre_lines', row_id FROM sabre_flat
    UNION ALL SELECT 'renewal_lines', row_id FROM stg_subscription_events
    UNION ALL SELECT 'tenant_lines', row_id FROM tenant_lines
    UNION ALL SELECT 'fx_lines', row_id FROM accepted_fx_lines
    UNION ALL SELECT 'catalog_files', row_id FROM stg_catalog_versions
    UNION ALL
    SELECT 'vueling_files', row_id
    FROM vueling_files
    WHERE row_id NOT IN (SELECT row_id FROM vueling_seats WHERE NOT is_readable)
)
SELECT
    feed, row_id,
    CASE
        WHEN text IS NULL OR NOT regexp_matches(text, '\S') THEN 'EMPTY'
        WHEN feed NOT IN ('amadeus_lines', 'sabre_lines')
            AND json_type(if(json_valid(text), text, 'null')) <> if(feed = 'vueling_files', 'ARRAY', 'OBJECT')
            THEN 'BAD_JSON'
        WHEN sound.row_id IS NULL THEN 'BAD_VALUE'
    END AS reason
FROM landed_records
LEFT JOIN sound USING (feed, row_id)
WHERE reason IS NOT NULL
