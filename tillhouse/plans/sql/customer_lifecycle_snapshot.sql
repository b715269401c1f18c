WITH spend AS (
    SELECT
        customer_id,
        sum(if(days_ago <= 60, cents, 0)) AS last_cents,
        sum(if(days_ago > 60, cents, 0)) AS prev_cents,
        count(*) FILTER (days_ago <= 60) AS last_n,
        count(*) FILTER (days_ago > 60) AS prev_n
    FROM {{current_orders}}
    WHERE days_ago <= 120
    GROUP BY customer_id, customer_id IS NULL AND days_ago <= 60
)
SELECT
    customer_id,
    last_cents / 100 AS spend_last_60,
    prev_cents / 100 AS spend_prev_60,
    last_n AS orders_last_60,
    prev_n AS orders_prev_60,
    (prev_cents - last_cents) / 100 AS spend_drop,
    if(last_n = 0, 'Churned', if(prev_n = 0, 'New', 'Active')) AS customer_status
FROM spend
