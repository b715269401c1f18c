SELECT
    transaction_id, customer_id, product_id, quantity, store_type, total_amount, transaction_date,
    payment_method, source_file_name, source_file_row_number, ingestion_timestamp
FROM {{current_orders}}
