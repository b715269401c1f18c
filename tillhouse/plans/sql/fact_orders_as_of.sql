WITH
    raw_order AS (FROM main.raw_order WHERE ingestion_timestamp < '2023-01-01'),
    raw_customer AS (FROM main.raw_customer WHERE ingestion_timestamp < '2023-01-01'),
    raw_product AS (FROM main.raw_product WHERE ingestion_timestamp < '2023-01-01')
SELECT
    transaction_id, transaction_date, customer_id, product_id, quantity, total_amount, country,
    customer_type, category
FROM {{described_orders}}
