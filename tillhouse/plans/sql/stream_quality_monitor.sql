SELECT
    load_date,
    count(*) AS total_rows,
    count(*) - count(transaction_id) AS null_id_rows,
    count(*) FILTER (paid IS NOT TRUE) AS bad_amount_rows,
    count(*) FILTER (customer_id IS NULL OR product_id IS NULL OR transaction_date IS NULL)
        AS incomplete_rows,
    count(*) FILTER (load_date - transaction_date > 1) AS late_rows,
    100 * count(transaction_id) FILTER (paid) / count(*) AS valid_pct
FROM (
    SELECT
        *,
        ingestion_timestamp::DATE AS load_date,
        isfinite(total_amount) AND total_amount > 0 AS paid
    FROM raw_order
)
GROUP BY ALL
