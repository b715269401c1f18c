WITH buyers AS (
    SELECT
        transaction_id,
        CASE
            WHEN transaction_date IS NULL THEN 'undated'
            WHEN valid_from::DATE > transaction_date THEN 'arrived_late'
            ELSE 'in_force'
        END AS customer_match,
        version_number AS customer_version, country, customer_type
    FROM {{current_orders}} JOIN {{customer_version_history}} USING (customer_id)
    WHERE customer_match <> 'arrived_late' OR version_number = 1
    QUALIFY version_number = max(version_number) OVER (PARTITION BY transaction_id)
), goods AS (
    SELECT
        transaction_id,
        CASE
            WHEN transaction_date IS NULL THEN 'undated'
            WHEN valid_from::DATE > transaction_date THEN 'arrived_late'
            ELSE 'in_force'
        END AS product_match,
        version_number AS product_version, category, price
    FROM {{current_orders}} JOIN {{product_version_history}} USING (product_id)
    WHERE product_match <> 'arrived_late' OR version_number = 1
    QUALIFY version_number = max(version_number) OVER (PARTITION BY transaction_id)
)
SELECT
    transaction_id, transaction_date, customer_id, product_id, quantity, store_type, payment_method,
    total_amount,
    coalesce(customer_match, 'unknown') AS customer_match, customer_version, country, customer_type,
    coalesce(product_match, 'unknown') AS product_match, product_version, category, price
FROM {{current_orders}}
LEFT JOIN buyers USING (transaction_id)
LEFT JOIN goods USING (transaction_id)
