-- Paths that only one of two consecutive versions has.
WITH RECURSIVE nodes (row_id, path, is_member, node) AS (
    SELECT row_id, '$', false, content::JSON FROM valid_catalogs WHERE row_id IS NOT NULL
    UNION ALL
    SELECT row_id, path || coalesce('.' || key, '[]'), key IS NOT NULL, child
    FROM (
        SELECT
            row_id, path, unnest(json_keys(node)) AS key,
            unnest(json_extract(node, '$.*') || json_extract(node, '$[*]')) AS child
        FROM nodes
    )
),
shapes AS (
    SELECT row_id, coalesce(list(DISTINCT path) FILTER (is_member), []) AS paths FROM nodes GROUP BY row_id
)
SELECT
    hub, row_id, previous_row_id, json_path,
    if(list_contains(later_paths, json_path), 'ADDED', 'REMOVED') AS change_type
FROM (
    SELECT
        version.*, earlier.paths AS earlier_paths, later.paths AS later_paths,
        unnest(earlier.paths || later.paths) AS json_path
    FROM ordered_versions AS version
    JOIN shapes AS later ON later.row_id = version.row_id
    JOIN shapes AS earlier ON earlier.row_id = previous_row_id
)
WHERE list_contains(earlier_paths, json_path) <> list_contains(later_paths, json_path)
