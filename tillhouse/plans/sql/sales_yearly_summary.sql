SELECT
    year(transaction_date) AS year,
    count(*) AS total_transactions,
    sum(quantity)::BIGINT AS total_units_sold,
    sum(cents) / 100 AS total_revenue
FROM {{current_orders}}
WHERE transaction_date IS NOT NULL
GROUP BY ALL
