-- Non-blank records per source, by mid-2025 and in all.
SELECT source_name, count(text) FILTER (landed_at < '2025-07-01') AS rows_before, count(text) AS rows_after
FROM unnest(['amadeus_lines', 'sabre_lines', 'vueling_files', 'renewal_lines', 'tenant_lines', 'fx_lines'])
    AS sources (source_name)
LEFT JOIN landed_records ON feed = source_name AND regexp_matches(text, '\S')
GROUP BY ALL
