WITH per_load AS (
    SELECT
        *,
        (name, email, country, customer_type, registration_date, age, gender, total_purchases)
            AS state
    FROM {{clean_customers}}
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, ingestion_timestamp
        ORDER BY (source_file_name, source_file_row_number) DESC
    ) = 1
), changes AS (
    FROM per_load
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY customer_id ORDER BY ingestion_timestamp)
)
SELECT
    customer_id,
    row_number() OVER in_time AS version_number,
    name, email, country, customer_type, registration_date, age, gender, total_purchases,
    ingestion_timestamp AS valid_from,
    lead(ingestion_timestamp) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY customer_id ORDER BY ingestion_timestamp)
