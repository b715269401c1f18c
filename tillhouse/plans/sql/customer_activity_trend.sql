SELECT
    customer_id,
    count(*) FILTER (days_ago <= 30) AS num_orders_last_30,
    count(*) FILTER (days_ago > 30) AS num_orders_prev_30,
    num_orders_last_30 - num_orders_prev_30 AS diff_prev_last_orders,
    if(num_orders_last_30 = 0, 'Churned', 'Active') AS customer_status
FROM {{current_orders}}
WHERE days_ago <= 60
GROUP BY customer_id, customer_id IS NULL AND days_ago <= 30
