WITH orders AS {{described_orders}}, orphans AS (
    SELECT
        'customer' AS dimension, customer_id AS missing_id, cents, transaction_date,
        customer_id IN (SELECT customer_id FROM raw_customer) AS sent
    FROM orders WHERE NOT has_customer
    UNION ALL
    SELECT
        'product', product_id, cents, transaction_date,
        product_id IN (SELECT product_id FROM raw_product)
    FROM orders WHERE NOT has_product
)
SELECT
    dimension,
    missing_id,
    if(missing_id IS NULL, 'null_id', if(sent, 'filtered', 'never_sent')) AS reason,
    count(*) AS order_count,
    sum(cents) / 100 AS revenue,
    min(transaction_date) AS first_date,
    max(transaction_date) AS last_date
FROM orphans
GROUP BY ALL
