-- Days on which a tenant's first attempts failed far more often than they usually do.
WITH firsts AS (
    SELECT client_code, event_ts_utc::DATE AS day, NOT is_success AS failed
    FROM stg_subscription_events
    WHERE client_code || invoice_id || is_success || event_ts_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_code, invoice_id ORDER BY event_ts_utc, row_id) = 1
)
SELECT client_code, day, count(*) AS invoices, count(*) FILTER (failed) AS failures, usual_failure_rate
FROM firsts
JOIN (SELECT client_code, avg(failed::INTEGER) AS usual_failure_rate FROM firsts GROUP BY ALL) USING (client_code)
GROUP BY client_code, day, usual_failure_rate
HAVING failures >= 5
    AND failures > invoices * usual_failure_rate + 4 * sqrt(invoices * usual_failure_rate * (1 - usual_failure_rate))
