-- The elements of each archived document's items.
SELECT row_id, generate_subscripts(items, 1)::INTEGER AS item_position, hub, catalog_hash, unnest(items) AS item
FROM (
    SELECT row_id, hub, md5(content) AS catalog_hash, json_extract(content, '$.items[*]') AS items FROM valid_catalogs
)
WHERE row_id IS NOT NULL
