SELECT
    transaction_date,
    store_type,
    count(*) AS order_count,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    sum(cents) / 100 AS revenue
FROM {{current_orders}}
GROUP BY ALL
