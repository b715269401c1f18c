-- The revenue of each known product that was sold.
SELECT product_id, product_name AS name, category, sum(cents) AS cents
FROM {{described_orders}}
WHERE has_product
GROUP BY ALL
