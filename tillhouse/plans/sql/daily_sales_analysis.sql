SELECT *, total_sales / nullif(total_quantity, 0) AS avg_price_per_unit,
    total_sales / num_transactions AS avg_transaction_value
FROM (
    SELECT
        transaction_date, product_id, product_name, category AS product_category, customer_id,
        customer_type, sum(quantity)::BIGINT AS total_quantity, sum(cents) / 100 AS total_sales,
        count(*) AS num_transactions
    FROM {{described_orders}}
    WHERE has_customer AND has_product
    GROUP BY ALL
)
