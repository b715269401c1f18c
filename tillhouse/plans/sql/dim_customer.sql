SELECT * REPLACE (TIMESTAMP '2024-01-05' AS last_updated_timestamp)
FROM {{merge_customers}}
