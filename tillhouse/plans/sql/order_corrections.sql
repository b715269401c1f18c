SELECT
    transaction_id,
    count(DISTINCT (
        customer_id, payment_method, product_id, quantity, store_type, total_amount,
        transaction_date
    )) AS versions,
    arg_max(cents, from_latest) / 100 AS first_amount,
    arg_min(cents, from_latest) / 100 AS current_amount,
    (arg_min(cents, from_latest) - arg_max(cents, from_latest)) / 100 AS amount_change,
    min(ingestion_timestamp) AS first_ingested,
    arg_min(source_file_name, from_latest) AS source_file_name,
    arg_min(source_file_row_number, from_latest) AS source_file_row_number,
    max(ingestion_timestamp) AS ingestion_timestamp
FROM {{order_versions}}
GROUP BY transaction_id
HAVING versions >= 2
