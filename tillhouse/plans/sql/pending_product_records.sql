-- The elements of the JSON files that wait to be loaded, typed, with what is wrong with them.
WITH records AS (
    SELECT file_name, unnest(elements) AS record, generate_subscripts(elements, 1) AS record_number
    FROM {{landed_product_files}} JOIN {{landing_inventory}} USING (file_name)
    WHERE entity = 'product' AND status = 'pending'
), split AS (
    SELECT *, json_extract_string(record, [
        'product_id', 'name', 'category', 'brand', 'price', 'stock_quantity', 'rating', 'is_active'
    ]) AS fields
    FROM records
), typed AS (
    SELECT
        *,
        [try_cast(regexp_extract(f, '^[+-]?\d+$') AS BIGINT) FOR f IN fields] AS integers,
        [try_cast(regexp_extract(f, '^[-+.\deE]+$') AS DOUBLE) FOR f IN fields] AS numbers
    FROM split
)
SELECT
    integers[1] AS product_id, fields[2] AS name, fields[3] AS category, fields[4] AS brand,
    numbers[5] AS price, integers[6] AS stock_quantity, numbers[7] AS rating,
    CASE fields[8] WHEN 'true' THEN true WHEN 'false' THEN false END AS is_active,
    file_name AS source_file_name, record_number AS source_file_row_number,
    CASE
        WHEN fields[1] IS NOT NULL AND product_id IS NULL THEN 'product_id'
        WHEN fields[5] IS NOT NULL AND price IS NULL THEN 'price'
        WHEN fields[6] IS NOT NULL AND stock_quantity IS NULL THEN 'stock_quantity'
        WHEN fields[7] IS NOT NULL AND rating IS NULL THEN 'rating'
        WHEN fields[8] IS NOT NULL AND is_active IS NULL THEN 'is_active'
    END AS bad_field,
    CASE
        WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN bad_field IS NOT NULL THEN 'bad_value'
    END AS reason
FROM typed
