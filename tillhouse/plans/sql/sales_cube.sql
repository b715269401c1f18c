SELECT
    grouping(year, country, category, store_type) AS rolled_up,
    year, country, category, store_type,
    count(*) AS order_count,
    count(DISTINCT customer_id) AS buyers,
    sum(quantity)::BIGINT AS units,
    sum(cents) / 100 AS revenue
FROM (SELECT *, year(transaction_date) AS year FROM {{described_orders}})
GROUP BY CUBE (year, country, category, store_type)
HAVING count(*) > 0
