WITH reads AS (
    SELECT entity, unnest(range(1, 4)) AS read_number FROM {{merge_messages}}
), delivered AS (
    SELECT *, if(ingestion_timestamp < '2023-12-01', 1, 2) AS read_number FROM {{bronze_keys}}
)
SELECT
    entity,
    read_number,
    count(source_file_name) AS rows_delivered,
    count(DISTINCT source_file_name) AS files_delivered,
    min(ingestion_timestamp) AS first_ingested,
    max(ingestion_timestamp) AS last_ingested
FROM reads LEFT JOIN delivered USING (entity, read_number)
GROUP BY ALL
