WITH lines AS (
    SELECT *, coalesce(len(split(line_text, ',')), 0) AS width FROM landing_customer
), files AS (
    SELECT
        file_name,
        [if(json_type(e) = 'OBJECT', json_keys(e), []) FOR e IN elements] AS names,
        ['product_id', 'name', 'category', 'brand', 'price', 'stock_quantity', 'rating',
            'is_active'] AS expected
    FROM {{landed_product_files}}
)
SELECT
    'customer' AS entity,
    file_name,
    count(*) FILTER (
        line_number = 1 AND lower(line_text) = 'customer_id,name,email,country,customer_type,'
            || 'registration_date,age,gender,total_purchases'
    ) > 0 AS layout_ok,
    count(*) FILTER (line_number <> 1) AS records,
    count(*) FILTER (line_number <> 1 AND width < 9) AS short_records,
    count(*) FILTER (line_number <> 1 AND width > 9) AS wide_records
FROM lines
WHERE file_name LIKE 'Customer/%.csv'
GROUP BY file_name
UNION ALL
SELECT
    'product',
    file_name,
    names IS NOT NULL,
    coalesce(len(names), 0),
    coalesce(len([1 FOR n IN names IF NOT list_has_all(n, expected)]), 0),
    coalesce(len([1 FOR n IN names IF NOT list_has_all(expected, n)]), 0)
FROM files
WHERE file_name LIKE 'Product/%.json'
