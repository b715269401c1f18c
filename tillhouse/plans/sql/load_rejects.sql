SELECT
    entity, source_file_name AS file_name, source_file_row_number AS record_number, reason,
    bad_field
FROM (
    SELECT 'customer' AS entity, * FROM {{pending_customer_records}}
    UNION ALL BY NAME SELECT 'product' AS entity, * FROM {{pending_product_records}}
    UNION ALL BY NAME SELECT 'order' AS entity, * FROM {{pending_order_records}}
)
WHERE reason IS NOT NULL
UNION ALL
SELECT entity, file_name, NULL, 'bad_file', NULL
FROM {{landed_product_files}} JOIN {{landing_inventory}} USING (file_name)
WHERE entity = 'product' AND status = 'pending' AND elements IS NULL
