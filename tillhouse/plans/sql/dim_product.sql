SELECT
    product_id, name, category, price, brand, stock_quantity, rating, is_active,
    TIMESTAMP '2024-01-05' AS last_updated_timestamp
FROM {{current_products}}
