WITH written AS (
    -- The same rules, applied to the loaded rows alone.
    WITH raw_product AS {{load_products_json}}
    SELECT * REPLACE (TIMESTAMP '2024-02-01' AS last_updated_timestamp) FROM {{dim_product}}
)
FROM {{dim_product}} ANTI JOIN written USING (product_id)
UNION ALL
FROM written
