-- The outcome of all 46 assertions.
SELECT *, failures = 0 AS passed
FROM (
    SELECT model, column_name, 'not_null' AS check_name, count(cells) - count(cells ->> column_name) AS failures
    FROM required_columns
    LEFT JOIN model_rows USING (model)
    GROUP BY ALL
    UNION ALL
    SELECT model, column_name, 'unique', count(key_value)
    FROM unique_columns
    LEFT JOIN quality_duplicate_keys USING (model, column_name)
    GROUP BY ALL
    UNION ALL
    SELECT model, column_name, 'accepted_values', count(bad_value)
    FROM listed_values
    LEFT JOIN quality_unaccepted_values USING (model, column_name)
    GROUP BY ALL
)
