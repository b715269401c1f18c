WITH written AS (
    -- The same rules, applied to the loaded rows alone.
    WITH raw_customer AS {{load_customers_csv}}
    SELECT * REPLACE (TIMESTAMP '2024-02-01' AS last_updated_timestamp) FROM {{dim_customer}}
)
FROM {{dim_customer}} ANTI JOIN written USING (customer_id)
UNION ALL
FROM written
