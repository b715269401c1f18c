-- Each bronze table's size after the landed files are loaded.
SELECT
    entity,
    count(*) FILTER (landed) AS rows_loaded,
    count(source_file_name) AS bronze_rows,
    count(DISTINCT source_file_name) AS bronze_files
FROM (
    SELECT 'customer' AS entity, source_file_name, false AS landed FROM raw_customer
    UNION ALL SELECT 'product', source_file_name, false FROM raw_product
    UNION ALL SELECT 'order', source_file_name, false FROM raw_order
    UNION ALL SELECT 'customer', source_file_name, true FROM {{load_customers_csv}}
    UNION ALL SELECT 'product', source_file_name, true FROM {{load_products_json}}
    UNION ALL SELECT 'order', source_file_name, true FROM {{load_orders_parquet}}
) RIGHT JOIN {{merge_messages}} USING (entity)
GROUP BY entity
