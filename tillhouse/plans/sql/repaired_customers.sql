-- Every bronze customer row, with the repaired values beside the original ones.
SELECT
    *,
    CASE
        WHEN regexp_full_match(customer_type, '(?i) *(regular|reg|r) *') THEN 'Regular'
        WHEN regexp_full_match(customer_type, '(?i) *(premium|prem|p) *') THEN 'Premium'
        ELSE 'Unknown'
    END AS new_type,
    CASE
        WHEN regexp_full_match(gender, '(?i) *(male|m) *') THEN 'Male'
        WHEN regexp_full_match(gender, '(?i) *(female|f) *') THEN 'Female'
        ELSE 'Other'
    END AS new_gender,
    if(age BETWEEN 18 AND 120, age, NULL) AS new_age,
    greatest(total_purchases, 0) AS new_purchases
FROM raw_customer
