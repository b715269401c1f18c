WITH orders AS {{described_orders}}, totals AS (
    SELECT
        customer_id, count(*) AS n, sum(cents) AS cents, count(DISTINCT product_id) AS products,
        min(transaction_date) AS first_order_date, max(transaction_date) AS last_order_date
    FROM orders
    GROUP BY ALL
), favourites AS (
    SELECT customer_id, category AS top_category
    FROM orders
    WHERE category IS NOT NULL
    GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(cents) DESC, category) = 1
)
SELECT
    customer_id, country, customer_type,
    coalesce(n, 0) AS order_count,
    coalesce(cents, 0) / 100 AS total_spent,
    coalesce(products, 0) AS distinct_products,
    first_order_date, last_order_date, top_category,
    customer_segment AS rfm_segment,
    customer_status AS lifecycle_status,
    customer_id IN (SELECT customer_id FROM {{inactive_customers_90_days}}) AS is_inactive
FROM {{current_customers}}
LEFT JOIN totals USING (customer_id)
LEFT JOIN favourites USING (customer_id)
LEFT JOIN {{rfm_segmentation}} USING (customer_id)
LEFT JOIN {{customer_lifecycle_snapshot}} USING (customer_id)
