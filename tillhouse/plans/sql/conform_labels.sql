WITH used AS (
    SELECT 'country' AS attribute, country AS spelling FROM {{current_customers}}
    UNION ALL SELECT 'category', category FROM {{current_products}} WHERE product_id IS NOT NULL
    UNION ALL SELECT 'store_type', store_type FROM {{current_orders}}
    UNION ALL SELECT 'payment_method', payment_method FROM {{current_orders}}
), counted AS (
    SELECT attribute, spelling, count(*) AS row_count
    FROM used
    WHERE spelling IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    nullif(trim(first_value(spelling) OVER (alike ORDER BY row_count DESC, spelling), ' '), '')
        AS standard_label,
    (sum(row_count) OVER alike)::BIGINT AS label_rows
FROM counted
WINDOW alike AS (PARTITION BY attribute, lower(trim(spelling, ' ')))
