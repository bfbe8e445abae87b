-- Faults in tenant settings, with the successful renewals of the tenant.
WITH paid AS (
    SELECT client_code, count(*) AS renewals FROM stg_subscription_events WHERE is_success GROUP BY ALL
),
issues AS (
    SELECT client_code, 'NOT_CONFIGURED' AS issue FROM paid ANTI JOIN stg_clients USING (client_code)
    UNION
    SELECT client_code, 'REPEATED' FROM stg_clients GROUP BY client_code HAVING count(*) > 1
    UNION
    SELECT client_code, 'CONFLICTING' FROM (SELECT DISTINCT * FROM stg_clients) GROUP BY client_code HAVING count(*) > 1
    UNION
    SELECT client_code, 'UNUSABLE_ZONE' FROM stg_clients ANTI JOIN pg_timezone_names() ON name = reporting_timezone
    UNION
    SELECT client_code, 'UNQUOTED_CURRENCY'
    FROM stg_clients
    ANTI JOIN stg_fx_rates ON currency = reporting_currency AND eur_per_unit > 0
)
SELECT client_code, issue, coalesce(renewals, 0) AS renewals
FROM issues
LEFT JOIN paid USING (client_code)
WHERE client_code IS NOT NULL
