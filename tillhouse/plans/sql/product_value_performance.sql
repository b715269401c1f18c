SELECT
    product_id, product_name, category, brand,
    count(*) AS total_transactions,
    sum(cents) / 100 AS total_revenue,
    (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS avg_transaction_value,
    sum(quantity)::BIGINT AS total_units_sold,
    rank() OVER (ORDER BY sum(cents) * 1_000_000_000_000_000_000 // count(*) DESC) AS value_rank
FROM {{described_orders}}
WHERE has_product AND days_ago <= 60
GROUP BY product_id, product_name, category, brand
