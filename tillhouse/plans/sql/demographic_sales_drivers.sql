SELECT
    country, gender, customer_type,
    count(*) AS total_customers,
    (200 * sum(total_purchases) + count(*)) // (2 * count(*)) / 100 AS avg_total_purchases
FROM {{current_customers}}
GROUP BY ALL
