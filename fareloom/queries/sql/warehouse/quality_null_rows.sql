-- The landed records behind nulls in required columns.
SELECT
    model, column_name,
    MAP {
        'Amadeus': 'amadeus_lines', 'Sabre': 'sabre_lines', 'Vueling': 'vueling_files', 'stg_fx_rates': 'fx_lines',
        'stg_subscription_events': 'renewal_lines', 'fct_mrr_alloc': 'renewal_lines'
    }[coalesce(cells ->> 'source_system', model)] AS feed,
    (cells ->> 'row_id')::BIGINT AS row_id,
    count(*) AS null_rows
FROM required_columns
JOIN model_rows USING (model)
WHERE row_id IS NOT NULL AND (cells ->> column_name) IS NULL
GROUP BY ALL
