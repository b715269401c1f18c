WITH sold AS (
    SELECT product_id, sum(quantity)::BIGINT AS units
    FROM {{current_orders}}
    WHERE days_ago <= 30 AND quantity > 0
    GROUP BY ALL
)
SELECT
    product_id,
    category,
    stock_quantity,
    stock_quantity * price AS stock_value,
    coalesce(units, 0) AS units_last_30,
    31 * stock_quantity::DOUBLE / units AS days_of_cover
FROM {{current_products}} LEFT JOIN sold USING (product_id)
WHERE is_active AND product_id IS NOT NULL
