-- Renewal events whose amount, time and dates are all readable or absent.
WITH texts AS (
    SELECT row_id, unnest(from_json(body, '{
        "eventId": "VARCHAR", "event": "VARCHAR", "success": "VARCHAR", "clientCode": "VARCHAR",
        "subscriptionId": "VARCHAR", "invoiceId": "VARCHAR", "currency": "VARCHAR", "amount": "VARCHAR",
        "eventDateTime": "VARCHAR", "invoiceDate": "VARCHAR", "paidFromDate": "VARCHAR",
        "quotaFromDate": "VARCHAR", "quotaToDate": "VARCHAR", "billingPeriod": "VARCHAR",
        "baseProduct": "VARCHAR", "phase": "VARCHAR", "hub": "VARCHAR"}'))
    FROM (SELECT row_id, CASE WHEN json_valid(payload) THEN payload END AS body FROM renewal_lines)
    WHERE json_type(body) = 'OBJECT'
),
typed AS (
    SELECT
        *,
        try_cast(regexp_extract(amount, '^[-+.\deE]+$') AS DECIMAL(18, 2)) AS amount_native,
        regexp_extract(eventDateTime, '^\d\d/[A-Z][a-z]{2}/\d{4}(:\d\d){3} [+-]\d{4}$') AS log_time,
        timezone('UTC', try_strptime(log_time, '%d/%b/%Y:%H:%M:%S %z')) AS event_ts_utc,
        [invoiceDate, paidFromDate, quotaFromDate, quotaToDate] AS date_texts,
        [try_cast(regexp_extract(day, '^\d{4}-\d\d-\d\d$') AS DATE) FOR day IN date_texts] AS dates
    FROM texts
)
SELECT
    row_id, eventId AS event_id, event AS event_name, success ILIKE 'true' AS is_success,
    clientCode AS client_code, subscriptionId AS subscription_id, invoiceId AS invoice_id,
    currency AS currency_native, amount_native, event_ts_utc,
    dates[1] AS invoice_date, dates[2] AS paid_from_date, dates[3] AS quota_from_date, dates[4] AS quota_to_date,
    ifnull(upper(billingPeriod), '') AS billing_period_hint, baseProduct AS base_product, phase, hub
FROM typed
WHERE (amount IS NULL) = (amount_native IS NULL)
    AND (eventDateTime IS NULL) = (event_ts_utc IS NULL)
    AND list_count(date_texts) = list_count(dates)
