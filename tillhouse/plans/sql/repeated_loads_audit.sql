SELECT
    entity,
    source_file_name,
    count(DISTINCT source_file_row_number) AS records,
    count(*) - records AS repeated_rows,
    min(ingestion_timestamp) AS first_loaded,
    max(ingestion_timestamp) AS last_loaded
FROM {{bronze_keys}}
GROUP BY entity, source_file_name
HAVING repeated_rows > 0
