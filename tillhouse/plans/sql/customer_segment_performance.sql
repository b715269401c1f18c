SELECT
    customer_type AS customer_segment,
    count(*) AS total_transactions,
    count(DISTINCT customer_id) AS unique_customers,
    (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS avg_order_value,
    sum(cents) / 100 AS total_revenue,
    (2 * sum(cents) + unique_customers) // (2 * unique_customers) / 100 AS revenue_per_customer
FROM {{described_orders}}
WHERE has_customer
GROUP BY customer_type
