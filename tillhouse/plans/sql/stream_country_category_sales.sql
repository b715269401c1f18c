SELECT country, category, count(*) AS order_count, sum(cents) / 100 AS revenue
FROM {{described_orders}}
WHERE has_customer AND has_product
GROUP BY ALL
