-- Monthly revenue from what had landed by mid-2025, against that from everything.
WITH early_rates AS (
    SELECT
        currency,
        date_trunc('month', rate_date)::DATE AS fx_month,
        first(eur_per_unit ORDER BY rate_date DESC, eur_per_unit DESC NULLS LAST) AS early_rate
    FROM accepted_fx_lines
    WHERE landed_at < '2025-07-01'
    GROUP BY ALL
)
SELECT
    client_code, recognition_month,
    sum(mrr_native * early_rate) FILTER (landed_at < '2025-07-01') AS reported_mrr_eur,
    sum(mrr_eur) AS restated_mrr_eur,
    count(*) FILTER (landed_at >= '2025-07-01') AS late_rows,
    reported_mrr_eur IS DISTINCT FROM restated_mrr_eur AS is_changed
FROM fct_mrr_alloc
JOIN renewal_lines USING (row_id)
LEFT JOIN early_rates ON currency = currency_native AND fx_month = recognition_month
GROUP BY client_code, recognition_month
