-- The rows of four datasets that each tenant receives, and those that are held back.
WITH tenants AS (
    SELECT DISTINCT client_code FROM stg_clients WHERE client_code IS NOT NULL
), owners AS (
    SELECT hub, min(client_code) AS client_code FROM stg_subscription_events JOIN tenants USING (client_code)
    GROUP BY hub HAVING count(DISTINCT client_code) = 1
), delivered AS (
    SELECT dataset AS name, tenants.client_code AS tenant, row_id
    FROM (
        SELECT 'stg_subscription_events' AS dataset, client_code AS code, row_id FROM stg_subscription_events
        UNION ALL SELECT 'fct_mrr_alloc', client_code, row_id FROM fct_mrr_alloc
        UNION ALL SELECT 'tenant_mrr_report', client_code, NULL FROM tenant_mrr_report
        UNION ALL SELECT 'stg_catalog_prices', client_code, row_id FROM stg_catalog_prices LEFT JOIN owners USING (hub)
    ) LEFT JOIN tenants ON client_code = code
)
SELECT
    dataset, client_code, count(name) AS row_count,
    if(dataset = 'tenant_mrr_report', NULL, count(DISTINCT row_id)) AS source_records
FROM (
    SELECT client_code, unnest(['stg_subscription_events', 'fct_mrr_alloc', 'tenant_mrr_report', 'stg_catalog_prices']) AS dataset
    FROM (FROM tenants UNION ALL SELECT NULL)
)
LEFT JOIN delivered ON name = dataset AND tenant IS NOT DISTINCT FROM client_code
GROUP BY dataset, client_code
