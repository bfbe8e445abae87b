-- Top-level plan fields that differ between consecutive versions.
WITH plans AS (
    SELECT row_id, item ->> 'name' AS item_name, arg_min(item, item_position) AS plan
    FROM item_documents
    GROUP BY 1, 2
),
members AS (
    SELECT row_id, item_name, map(json_keys(plan), json_extract(plan, '$.*')::VARCHAR[]) AS fields FROM plans
)
SELECT
    hub, row_id, item_name, field_name,
    CASE
        WHEN NOT map_contains(earlier_fields, field_name) THEN 'ADDED'
        WHEN NOT map_contains(later_fields, field_name) THEN 'REMOVED'
        ELSE 'CHANGED'
    END AS change_type
FROM (
    SELECT
        hub, version.row_id, later.item_name, earlier.fields AS earlier_fields, later.fields AS later_fields,
        unnest(list_distinct(map_keys(earlier.fields) || map_keys(later.fields))) AS field_name
    FROM ordered_versions AS version
    JOIN members AS later ON later.row_id = version.row_id
    JOIN members AS earlier ON earlier.row_id = previous_row_id AND earlier.item_name = later.item_name
)
WHERE earlier_fields[field_name] IS DISTINCT FROM later_fields[field_name]
