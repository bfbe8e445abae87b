-- Archived and polled documents that are JSON objects with a readable or absent effective date.
SELECT
    *,
    json_normalize(CASE WHEN json_valid(payload) THEN payload END)::VARCHAR AS content,
    try_cast(
        regexp_extract(content ->> 'effectiveDate', '^(\d{4}-\d\d-\d\d(T[\d:.]+)?)(Z|[+-][\d:]+)?$', 1) AS TIMESTAMP
    ) AS effective_date
FROM (SELECT * FROM catalog_files UNION ALL BY NAME SELECT DISTINCT * FROM catalog_polls)
WHERE json_type(content) = 'OBJECT' AND ((content ->> 'effectiveDate') IS NULL) = (effective_date IS NULL)
