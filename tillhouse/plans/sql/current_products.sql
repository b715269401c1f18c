FROM {{clean_products}}
QUALIFY product_id IS NULL OR row_number() OVER (
    PARTITION BY product_id
    ORDER BY (ingestion_timestamp, source_file_name, source_file_row_number) DESC
) = 1
