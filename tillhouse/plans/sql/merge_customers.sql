SELECT
    * EXCLUDE (source_file_name, source_file_row_number, ingestion_timestamp),
    if(ingestion_timestamp < '2023-12-01', '2023-12-01', '2024-01-05')::TIMESTAMP
        AS last_updated_timestamp
FROM {{current_customers}}
