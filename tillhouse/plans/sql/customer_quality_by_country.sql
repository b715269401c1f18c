WITH checked AS (
    SELECT
        country,
        customer_id IS NOT NULL AND email IS NOT NULL AS kept,
        customer_type IS DISTINCT FROM new_type AS retyped,
        gender IS DISTINCT FROM new_gender AS regendered,
        age IS DISTINCT FROM new_age AS unaged,
        total_purchases IS DISTINCT FROM new_purchases AS floored
    FROM {{repaired_customers}}
)
SELECT
    country,
    count(*) AS total_rows,
    count(*) FILTER (NOT kept) AS excluded_rows,
    count(*) FILTER (kept AND retyped) AS type_repairs,
    count(*) FILTER (kept AND regendered) AS gender_repairs,
    count(*) FILTER (kept AND unaged) AS age_repairs,
    count(*) FILTER (kept AND floored) AS purchases_repairs,
    count(*) FILTER (kept AND NOT (retyped OR regendered OR unaged OR floored)) AS clean_rows
FROM checked
GROUP BY ALL
