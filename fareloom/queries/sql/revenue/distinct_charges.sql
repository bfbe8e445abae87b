-- Each real payment once, with the last month in which anything was charged.
SELECT *, max(recognition_month) OVER () AS last_month
FROM (
    SELECT *
    FROM recognized_attempts
    WHERE is_success
        AND row_id IN (SELECT row_id FROM events_deduplicated)
        AND client_code || subscription_id || currency_native || amount_native || recognition_month IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY recognition_month) = 1
)
