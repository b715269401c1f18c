FROM {{clean_customers}}
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY (ingestion_timestamp, source_file_name, source_file_row_number) DESC
) = 1
