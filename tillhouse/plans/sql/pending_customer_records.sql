-- The lines of the CSV files that wait to be loaded, typed, with what is wrong with them.
WITH lines AS (
    SELECT
        file_name, line_number - 1 AS record_number,
        [if(text IN ('NULL', 'null', ''), NULL, text) FOR text IN split(line_text, ',')] AS fields
    FROM landing_customer JOIN {{landing_inventory}} USING (file_name)
    WHERE entity = 'customer' AND status = 'pending' AND line_number <> 1
), typed AS (
    SELECT *, [try_cast(regexp_extract(f, '^[+-]?\d+$') AS BIGINT) FOR f IN fields] AS integers
    FROM lines
)
SELECT
    integers[1] AS customer_id, fields[2] AS name, fields[3] AS email, fields[4] AS country,
    fields[5] AS customer_type,
    try_cast(regexp_extract(fields[6], '^\d{4}-\d\d-\d\d$') AS DATE) AS registration_date,
    integers[7] AS age, fields[8] AS gender, integers[9] AS total_purchases,
    file_name AS source_file_name, record_number AS source_file_row_number,
    CASE
        WHEN len(fields) <> 9 THEN NULL
        WHEN fields[1] IS NOT NULL AND customer_id IS NULL THEN 'customer_id'
        WHEN fields[6] IS NOT NULL AND registration_date IS NULL THEN 'registration_date'
        WHEN fields[7] IS NOT NULL AND age IS NULL THEN 'age'
        WHEN fields[9] IS NOT NULL AND total_purchases IS NULL THEN 'total_purchases'
    END AS bad_field,
    CASE
        WHEN len(fields) IS DISTINCT FROM 9 THEN 'field_count'
        WHEN bad_field IS NOT NULL THEN 'bad_value'
    END AS reason
FROM typed
