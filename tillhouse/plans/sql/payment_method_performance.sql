WITH methods AS (
    SELECT payment_method, count(*) AS n, sum(cents) AS cents, sum(count(*)) OVER () AS all_n
    FROM {{current_orders}}
    GROUP BY payment_method
)
SELECT
    payment_method,
    n AS total_transactions,
    (2 * cents + n) // (2 * n) / 100 AS avg_order_value,
    cents / 100 AS total_revenue,
    (20000 * n + all_n) // (2 * all_n) / 100 AS transaction_share_percent
FROM methods
