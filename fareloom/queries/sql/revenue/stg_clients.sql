-- Tenant settings, exactly as sent.
SELECT
    payload ->> 'clientCode' AS client_code,
    payload ->> 'client_name' AS client_name,
    payload ->> 'reporting_timezone' AS reporting_timezone,
    payload ->> 'reporting_currency' AS reporting_currency
FROM (SELECT CASE WHEN json_valid(payload) THEN payload END AS payload FROM tenant_lines)
WHERE json_type(payload) = 'OBJECT'
