-- Every row of the three bronze tables: its key as text, why silver drops it, and its lineage.
SELECT
    'customer' AS entity,
    customer_id::VARCHAR AS record_key,
    CASE WHEN customer_id IS NULL THEN 'null_id' WHEN email IS NULL THEN 'null_email' END AS reason,
    source_file_name, source_file_row_number, ingestion_timestamp
FROM raw_customer
UNION ALL
SELECT
    'product', product_id::VARCHAR, NULL,
    source_file_name, source_file_row_number, ingestion_timestamp
FROM raw_product
UNION ALL
SELECT
    'order',
    transaction_id,
    CASE
        WHEN transaction_id IS NULL THEN 'null_id'
        WHEN (isfinite(total_amount) AND total_amount > 0) IS NOT TRUE THEN 'bad_amount'
    END,
    source_file_name, source_file_row_number, ingestion_timestamp
FROM raw_order
