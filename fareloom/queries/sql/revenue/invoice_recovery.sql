-- Invoices with a failure, and the first success after it.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY client_code, invoice_id ORDER BY event_ts_utc, row_id) AS attempt
    FROM events_deduplicated
    WHERE client_code || invoice_id || is_success || event_ts_utc IS NOT NULL
),
failing AS (
    SELECT *, min(attempt) FILTER (NOT is_success) OVER (PARTITION BY client_code, invoice_id) AS failure
    FROM numbered
    QUALIFY attempt >= failure
),
recovering AS (
    SELECT *, min(attempt) FILTER (is_success) OVER (PARTITION BY client_code, invoice_id) AS recovery FROM failing
)
SELECT
    client_code, invoice_id,
    min(event_ts_utc) AS first_failed_at,
    first(currency_native ORDER BY attempt) AS currency_native,
    first(amount_native ORDER BY attempt) AS amount_native,
    coalesce(min(recovery - failure), count(*)) AS failed_attempts,
    min(event_ts_utc) FILTER (attempt = recovery) AS recovered_at,
    date_diff('second', first_failed_at, recovered_at) AS seconds_to_recover
FROM recovering
GROUP BY client_code, invoice_id
