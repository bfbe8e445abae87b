-- The fourteen models and their row counts.
SELECT model, layer, materialization, count(cells) AS row_count
FROM (
    SELECT layer, materialization, unnest(models) AS model
    FROM (VALUES
        ('raw', 'view', ['amadeus_flat', 'sabre_flat', 'vueling_flat']),
        ('staging', 'table', ['stg_bookings', 'stg_clients', 'stg_subscription_events']),
        ('staging', 'table', ['stg_fx_rates', 'stg_fx_rates_monthly']),
        ('analytics', 'table', ['dim_bookings']),
        ('analytics', 'view', ['dim_client', 'fct_mrr_alloc', 'vw_bookings_summary']),
        ('analytics', 'view', ['mart_customer__mrr_monthly', 'mart_internal__mrr_monthly_eur'])
    ) AS layers (layer, materialization, models)
)
LEFT JOIN model_rows USING (model)
GROUP BY ALL
