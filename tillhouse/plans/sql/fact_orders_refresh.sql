WITH written AS (
    -- The same rules, applied to the loaded rows alone.
    WITH raw_order AS {{load_orders_parquet}}
    SELECT * REPLACE (TIMESTAMP '2024-02-01' AS last_updated_timestamp) FROM {{fact_orders}}
)
FROM {{fact_orders}} ANTI JOIN written USING (transaction_id)
UNION ALL
FROM written
