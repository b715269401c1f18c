WITH growth AS {{product_revenue_growth}}, lists AS (
    SELECT 'increase' AS list_name, * FROM growth WHERE revenue_increase > 0
    UNION ALL
    SELECT lower(product_status), * FROM growth WHERE product_status IN ('Growing', 'Declining')
)
SELECT
    list_name,
    row_number() OVER (PARTITION BY list_name ORDER BY abs(revenue_increase) DESC, product_id)
        AS place,
    * EXCLUDE (list_name)
FROM lists
QUALIFY place <= 10
