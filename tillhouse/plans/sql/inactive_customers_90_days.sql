SELECT customer_id, customer_name
FROM {{described_orders}}
WHERE has_customer
GROUP BY customer_id, customer_name
HAVING count(*) FILTER (days_ago <= 90) = 0
