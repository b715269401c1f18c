SELECT * EXCLUDE (bad_field, reason), TIMESTAMP '2024-02-01' AS ingestion_timestamp
FROM {{pending_product_records}}
WHERE reason IS NULL
