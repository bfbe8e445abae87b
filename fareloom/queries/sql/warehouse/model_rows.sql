-- Every row of every model as a JSON object, so that checks can name models and columns as data.
SELECT 'amadeus_flat' AS model, to_json(t) AS cells FROM amadeus_flat AS t
UNION ALL SELECT 'sabre_flat', to_json(t) FROM sabre_flat AS t
UNION ALL SELECT 'vueling_flat', to_json(t) FROM vueling_flat AS t
UNION ALL SELECT 'stg_bookings', to_json(t) FROM stg_bookings AS t
UNION ALL SELECT 'stg_clients', to_json(t) FROM stg_clients AS t
UNION ALL SELECT 'stg_fx_rates', to_json(t) FROM stg_fx_rates AS t
UNION ALL SELECT 'stg_fx_rates_monthly', to_json(t) FROM stg_fx_rates_monthly AS t
UNION ALL SELECT 'stg_subscription_events', to_json(t) FROM stg_subscription_events AS t
UNION ALL SELECT 'dim_bookings', to_json(t) FROM dim_bookings AS t
UNION ALL SELECT 'dim_client', to_json(t) FROM stg_clients AS t
UNION ALL SELECT 'fct_mrr_alloc', to_json(t) FROM fct_mrr_alloc AS t
UNION ALL SELECT 'vw_bookings_summary', to_json(t) FROM bookings_build AS t
UNION ALL SELECT 'mart_customer__mrr_monthly', to_json(t) FROM tenant_mrr_report AS t
UNION ALL SELECT 'mart_internal__mrr_monthly_eur', to_json(t) FROM mrr_build AS t
