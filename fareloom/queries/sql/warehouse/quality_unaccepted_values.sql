-- Values outside their lists.
SELECT model, column_name, cells ->> column_name AS bad_value, count(*) AS occurrences
FROM listed_values
JOIN model_rows USING (model)
WHERE NOT list_contains(allowed, bad_value)
GROUP BY ALL
