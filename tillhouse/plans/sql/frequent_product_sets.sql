WITH RECURSIVE contents AS (
    SELECT DISTINCT customer_id, transaction_date, product_id
    FROM {{current_orders}}
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND transaction_date IS NOT NULL
), occurrences AS (
    SELECT customer_id, transaction_date, [product_id] AS ids FROM contents
    UNION ALL
    SELECT customer_id, transaction_date, list_append(ids, product_id)
    FROM occurrences JOIN contents USING (customer_id, transaction_date)
    WHERE product_id > ids[-1]
    QUALIFY count(DISTINCT customer_id) OVER (PARTITION BY ids, product_id)
        >= (SELECT greatest(3, count(DISTINCT customer_id) / 2000) FROM contents)
)
SELECT
    array_to_string(ids, ',') AS product_ids,
    len(ids) AS set_size,
    count(DISTINCT customer_id) AS customers
FROM occurrences
WHERE len(ids) >= 2
GROUP BY ids
