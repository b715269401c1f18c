WITH files AS (
    SELECT
        'customer' AS entity, file_name, count(*) AS file_size,
        file_name LIKE 'Customer/%.csv' AS loadable,
        file_name IN (SELECT source_file_name FROM main.raw_customer) AS loaded
    FROM landing_customer GROUP BY file_name
    UNION ALL
    SELECT
        'product', file_name, coalesce(octet_length(content), 0),
        file_name LIKE 'Product/%.json',
        file_name IN (SELECT source_file_name FROM main.raw_product)
    FROM landing_product
    UNION ALL
    SELECT
        'order', file_name, count(*),
        file_name LIKE 'Order/%.parquet',
        file_name IN (SELECT source_file_name FROM main.raw_order)
    FROM landing_order GROUP BY file_name
)
SELECT
    entity, file_name, file_size,
    CASE WHEN NOT loadable THEN 'ignored' WHEN loaded THEN 'loaded' ELSE 'pending' END AS status
FROM files
