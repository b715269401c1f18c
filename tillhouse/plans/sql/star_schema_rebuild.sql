WITH facts AS (
    SELECT *, year(transaction_date) BETWEEN 2020 AND 2023 AS has_date FROM {{described_orders}}
)
SELECT
    'fact_orders' AS table_name,
    count(*) AS row_count,
    count(DISTINCT transaction_id) AS distinct_keys,
    count(*) FILTER (has_customer AND has_product AND has_date) AS facts_matched
FROM facts
UNION ALL
SELECT
    'dim_customer', count(*), count(DISTINCT customer_id),
    (SELECT count(*) FROM facts WHERE has_customer)
FROM {{dim_customer}}
UNION ALL
SELECT
    'dim_product', count(*), count(DISTINCT product_id),
    (SELECT count(*) FROM facts WHERE has_product)
FROM {{dim_product}}
UNION ALL
SELECT 'dim_date', 1461, 1461, (SELECT count(*) FROM facts WHERE has_date)
