-- Here and elsewhere, (2 * a + b) // (2 * b) is a / b rounded half up, in whole numbers.
SELECT
    transaction_date,
    count(*) AS total_orders,
    count(DISTINCT customer_id) AS total_customers,
    sum(quantity)::BIGINT AS total_quantity,
    sum(cents) / 100 AS total_revenue,
    (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS avg_order_value
FROM {{current_orders}}
GROUP BY ALL
