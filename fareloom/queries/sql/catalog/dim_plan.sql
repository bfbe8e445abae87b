-- Every plan as its last listing describes it.
WITH products AS (
    SELECT row_id, product ->> 'name' AS product_code, arg_min(product, place) AS product
    FROM (
        SELECT row_id, generate_subscripts(listed, 1) AS place, unnest(listed) AS product
        FROM (SELECT row_id, json_extract(content, '$.products[*]') AS listed FROM valid_catalogs)
    )
    GROUP BY 1, 2
)
SELECT
    hub, item_name, item_pretty_name, visible, product_code, quota_limit,
    product ->> 'category' AS category, product ->> 'network' AS network, product ->> 'tripType' AS trip_type,
    count(DISTINCT row_id) OVER listings AS versions,
    min(effective_date) OVER listings AS first_effective_date,
    age = 1 AS is_current
FROM stg_catalog_items
JOIN ordered_versions USING (row_id, hub)
LEFT JOIN products USING (row_id, product_code)
WHERE item_name IS NOT NULL
WINDOW listings AS (PARTITION BY hub, item_name)
QUALIFY row_number() OVER (listings ORDER BY age, item_position) = 1
