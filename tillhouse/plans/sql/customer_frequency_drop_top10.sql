SELECT
    row_number() OVER (ORDER BY diff_prev_last_orders, customer_id) AS place,
    customer_id,
    name AS customer_name,
    num_orders_last_30,
    num_orders_prev_30,
    -diff_prev_last_orders AS order_drop
FROM {{customer_activity_trend}} LEFT JOIN {{current_customers}} USING (customer_id)
WHERE customer_id IS NOT NULL AND diff_prev_last_orders < 0
QUALIFY place <= 10
