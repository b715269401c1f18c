SELECT
    customer_id, customer_type, product_id, product_name, category AS product_category,
    month_start AS purchase_month,
    count(*) AS purchase_count,
    sum(quantity)::BIGINT AS total_quantity,
    sum(cents) / 100 AS total_spent,
    sum(cents) / 100 / count(*) AS avg_purchase_amount,
    max(days_ago) - min(days_ago) AS days_between_first_last_purchase
FROM {{described_orders}}
WHERE has_customer AND has_product
GROUP BY ALL
