SELECT
    entity,
    record_key,
    reason,
    bool_or(reason IS NULL) OVER (PARTITION BY entity, record_key) AS key_in_silver,
    source_file_name, source_file_row_number, ingestion_timestamp
FROM {{bronze_keys}}
QUALIFY reason IS NOT NULL
