WITH per_load AS (
    SELECT *, (name, category, brand, price, is_active) AS state
    FROM {{clean_products}}
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, ingestion_timestamp
        ORDER BY (source_file_name, source_file_row_number) DESC
    ) = 1
), changes AS (
    FROM per_load
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY product_id ORDER BY ingestion_timestamp)
)
SELECT
    product_id,
    row_number() OVER in_time AS version_number,
    name, category, brand, price, is_active,
    ingestion_timestamp AS valid_from,
    lead(ingestion_timestamp) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY product_id ORDER BY ingestion_timestamp)
