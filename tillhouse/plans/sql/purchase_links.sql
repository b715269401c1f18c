-- Who bought what, with the number of links at either end.
SELECT
    *,
    count(*) OVER (PARTITION BY product_id) AS buyers,
    count(*) OVER (PARTITION BY customer_id) AS products
FROM (SELECT DISTINCT customer_id, product_id FROM {{current_orders}})
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
