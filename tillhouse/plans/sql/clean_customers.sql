SELECT * EXCLUDE (new_type, new_gender, new_age, new_purchases) REPLACE (
    new_type AS customer_type,
    new_gender AS gender,
    new_age AS age,
    new_purchases AS total_purchases
)
FROM {{repaired_customers}}
WHERE customer_id IS NOT NULL AND email IS NOT NULL
