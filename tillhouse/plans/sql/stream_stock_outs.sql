WITH updates AS (
    SELECT DISTINCT
        product_id, ingestion_timestamp, source_file_name, source_file_row_number,
        is_active IS TRUE AND coalesce(stock_quantity, 0) <= 0 AS is_out
    FROM raw_product
    WHERE product_id IS NOT NULL
), placed AS (
    SELECT
        *,
        count(*) FILTER (NOT is_out) OVER in_order AS run,
        row_number() OVER in_order AS place,
        lead(ingestion_timestamp) OVER in_order AS next_loaded
    FROM updates
    WINDOW in_order AS (
        PARTITION BY product_id
        ORDER BY ingestion_timestamp, source_file_name, source_file_row_number
    )
)
SELECT
    product_id,
    row_number() OVER (PARTITION BY product_id ORDER BY run) AS episode_number,
    min(ingestion_timestamp) AS started_at,
    last(next_loaded ORDER BY place) AS ended_at,
    count(*) AS updates
FROM placed
WHERE is_out
GROUP BY product_id, run
