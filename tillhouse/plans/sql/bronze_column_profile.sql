WITH records AS (
    SELECT 'customer' AS entity, ingestion_timestamp, to_json(r) AS record FROM raw_customer AS r
    UNION ALL SELECT 'product', ingestion_timestamp, to_json(r) FROM raw_product AS r
    UNION ALL SELECT 'order', ingestion_timestamp, to_json(r) FROM raw_order AS r
), cells AS (
    SELECT
        entity, date_trunc('month', ingestion_timestamp)::DATE AS load_month, column_name,
        record ->> column_name AS written,
        CASE
            WHEN column_name LIKE '%date' THEN written::DATE - DATE '1970-01-01'
            WHEN column_name = 'is_active' THEN written::BOOLEAN::INTEGER
            WHEN json_type(record, column_name) = 'VARCHAR' THEN length(written)
            ELSE written::DOUBLE
        END AS measure
    FROM records, unnest(json_keys(record)[:-4]) AS names (column_name)
), counted AS (
    SELECT
        entity, load_month, column_name, if(measure = 0, '', written) AS value,
        count(*) AS n, min(if(isfinite(measure), measure, NULL)) AS finite,
        load_month = min(load_month) OVER (PARTITION BY entity, column_name, value) AS is_new
    FROM cells
    GROUP BY entity, load_month, column_name, value
)
SELECT
    entity, load_month, column_name,
    sum(n)::BIGINT AS row_count,
    sum(if(value IS NULL, n, 0))::BIGINT AS null_count,
    count(value) AS distinct_count,
    count(value) FILTER (is_new) AS new_values,
    max(if(value IS NULL, 0, n)) AS top_count,
    min(finite) AS min_measure,
    max(finite) AS max_measure
FROM counted
GROUP BY ALL
