SELECT
    category,
    product_name,
    sum(cents) / 100 AS revenue,
    rank() OVER (PARTITION BY category ORDER BY sum(cents) DESC) AS category_rank
FROM {{described_orders}}
WHERE has_product
GROUP BY category, product_name
QUALIFY category_rank <= 3
