-- The records of the Parquet files that wait to be loaded, typed, with what is wrong with them.
WITH typed AS (
    SELECT
        *,
        try_cast(regexp_extract(quantity, '^[+-]?\d+$') AS BIGINT) AS units,
        try_cast(regexp_extract(total_amount, '^[-+.\deE]+$') AS DOUBLE) AS amount,
        try_cast(regexp_extract(transaction_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS sold_on
    FROM landing_order JOIN {{landing_inventory}} USING (file_name)
    WHERE entity = 'order' AND status = 'pending'
)
SELECT
    customer_id, payment_method, product_id, units AS quantity, store_type,
    amount AS total_amount, sold_on AS transaction_date, transaction_id,
    file_name AS source_file_name, record_number AS source_file_row_number,
    CASE
        WHEN typed.quantity IS NOT NULL AND units IS NULL THEN 'quantity'
        WHEN typed.total_amount IS NOT NULL AND amount IS NULL THEN 'total_amount'
        WHEN typed.transaction_date IS NOT NULL AND sold_on IS NULL THEN 'transaction_date'
    END AS bad_field,
    if(bad_field IS NULL, NULL, 'bad_value') AS reason
FROM typed
