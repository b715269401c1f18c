SELECT
    transaction_id, transaction_date, customer_id, product_id, quantity, store_type,
    payment_method, total_amount, TIMESTAMP '2024-01-05' AS last_updated_timestamp
FROM {{current_orders}}
