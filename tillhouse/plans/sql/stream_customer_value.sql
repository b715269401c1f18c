SELECT
    customer_id,
    min(transaction_date) AS first_purchase_date,
    max(transaction_date) AS last_purchase_date,
    count(*) AS frequency,
    sum(cents) / 100 AS monetary
FROM {{current_orders}}
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY ALL
