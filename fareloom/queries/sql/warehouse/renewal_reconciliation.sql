-- Where each landed line went.
WITH lines AS (
    SELECT
        row_id, sender, date_trunc('month', landed_at)::DATE AS landing_month,
        CASE
            WHEN staged.row_id IS NULL THEN 'rejected'
            WHEN kept.row_id IS NULL THEN 'redelivered'
            ELSE coalesce(kept.is_success::VARCHAR, 'unflagged')
        END AS fate
    FROM renewal_lines
    LEFT JOIN stg_subscription_events AS staged USING (row_id)
    LEFT JOIN events_deduplicated AS kept USING (row_id)
)
SELECT
    sender, landing_month,
    count(DISTINCT row_id) AS landed,
    count(DISTINCT row_id) FILTER (fate = 'rejected') AS rejected,
    count(DISTINCT row_id) FILTER (fate = 'redelivered') AS redelivered,
    count(DISTINCT row_id) FILTER (fate = 'true') AS succeeded,
    count(DISTINCT row_id) FILTER (fate = 'false') AS failed,
    count(DISTINCT row_id) FILTER (fate = 'unflagged') AS unflagged,
    count(billing_period) AS fact_rows,
    count(billing_period) FILTER ((client_code IN (SELECT client_code FROM stg_clients)) IS NOT TRUE)
        AS unknown_tenant_rows,
    coalesce(sum(mrr_eur) FILTER (fate = 'redelivered'), 0) AS redelivered_mrr_eur
FROM lines
LEFT JOIN fct_mrr_alloc USING (row_id)
GROUP BY sender, landing_month
