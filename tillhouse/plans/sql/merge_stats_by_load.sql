WITH history AS (
    SELECT *, min(ingestion_timestamp) FILTER (reason IS NULL) OVER same_key AS first_valid
    FROM {{bronze_keys}}
    WINDOW same_key AS (PARTITION BY entity, record_key)
)
SELECT
    entity,
    ingestion_timestamp,
    count(*) AS rows_read,
    count(DISTINCT record_key) FILTER (reason IS NULL AND ingestion_timestamp = first_valid)
        + count(*) FILTER (reason IS NULL AND record_key IS NULL) AS rows_inserted,
    count(DISTINCT record_key) FILTER (reason IS NULL AND ingestion_timestamp > first_valid)
        AS rows_updated,
    printf(template, rows_inserted, rows_updated) AS message
FROM history JOIN {{merge_messages}} USING (entity)
GROUP BY entity, ingestion_timestamp, template
