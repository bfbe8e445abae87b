-- Runs of polls with one content.
WITH runs AS (
    SELECT
        hub, content, min(step) AS first_step,
        min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS polls
    FROM (
        SELECT
            hub, content, fetched_at,
            row_number() OVER (PARTITION BY hub ORDER BY fetched_at, poll_id) AS step,
            row_number() OVER (PARTITION BY hub, content ORDER BY fetched_at, poll_id) AS sighting
        FROM valid_catalogs
        WHERE poll_id IS NOT NULL
    )
    GROUP BY hub, content, step - sighting
)
SELECT
    hub,
    (row_number() OVER (PARTITION BY hub ORDER BY first_step))::INTEGER AS activation,
    first_seen, last_seen, polls,
    first_step > min(first_step) OVER (PARTITION BY hub, content) AS is_revert,
    (hub, md5(content)) IN (SELECT (hub, catalog_hash) FROM stg_catalog_versions) AS is_archived
FROM runs
