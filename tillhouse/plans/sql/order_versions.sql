-- The valid order rows with their amounts in cents, numbered from the latest of each order.
SELECT
    *,
    (total_amount::VARCHAR::DECIMAL(30, 2) * 100)::HUGEINT AS cents,
    row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY (ingestion_timestamp, source_file_name, source_file_row_number) DESC
    ) AS from_latest
FROM {{clean_orders}}
