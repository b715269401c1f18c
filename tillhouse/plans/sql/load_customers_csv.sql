SELECT * EXCLUDE (bad_field, reason), TIMESTAMP '2024-02-01' AS ingestion_timestamp
FROM {{pending_customer_records}}
WHERE reason IS NULL
