-- Repeated key values.
SELECT model, column_name, cells ->> column_name AS key_value, count(*) AS occurrences
FROM unique_columns
JOIN model_rows USING (model)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1
