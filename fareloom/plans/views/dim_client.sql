-- Each tenant's reporting settings.
SELECT client_code, client_name, reporting_timezone, reporting_currency FROM $staging.stg_clients
