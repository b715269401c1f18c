WITH counts AS (
    SELECT
        'customer' AS entity,
        count(*) AS rows_checked,
        count(*) - count(customer_id) AS null_id,
        count(*) - count(email) AS null_email,
        count(*) FILTER (new_type = 'Unknown') AS unknown_type,
        count(*) FILTER (new_gender = 'Other') AS other_gender,
        count(*) - count(new_age) AS bad_age,
        count(*) FILTER ((total_purchases >= 0) IS NOT TRUE) AS bad_purchases
    FROM {{repaired_customers}}
    UNION ALL BY NAME
    SELECT
        'product' AS entity,
        count(*) AS rows_checked,
        count(*) - count(product_id) AS null_id,
        count(*) FILTER (price < 0) AS negative_price,
        count(*) FILTER ((stock_quantity >= 0) IS NOT TRUE) AS bad_stock,
        count(*) FILTER ((rating BETWEEN 0 AND 5) IS NOT TRUE) AS bad_rating
    FROM raw_product
    UNION ALL BY NAME
    SELECT
        'order' AS entity,
        count(*) AS rows_checked,
        count(*) - count(transaction_id) AS null_id,
        count(*) FILTER ((isfinite(total_amount) AND total_amount > 0) IS NOT TRUE) AS bad_amount
    FROM raw_order
)
SELECT
    entity, rule_name, rows_checked, rows_hit, 100 * rows_hit / nullif(rows_checked, 0) AS hit_pct
FROM (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (entity, rows_checked)) INTO NAME rule_name VALUE rows_hit
)
