WITH versions AS (
    SELECT product_id, ingestion_timestamp::DATE AS loaded_on, category, price
    FROM raw_product
    QUALIFY row_number() OVER (
        PARTITION BY product_id, loaded_on
        ORDER BY (ingestion_timestamp, source_file_name, source_file_row_number) DESC
    ) = 1
), priced AS (
    SELECT *, quantity * (try_cast(price::VARCHAR AS DECIMAL(30, 2)) * 100)::HUGEINT AS listed
    FROM {{current_orders}} AS orders
    ASOF JOIN versions ON orders.product_id = versions.product_id AND transaction_date >= loaded_on
)
SELECT
    date_trunc('month', transaction_date)::DATE AS month_start,
    category,
    count(*) AS order_count,
    count(*) FILTER (cents < listed) AS discounted_orders,
    sum(listed) / 100 AS list_value,
    sum(cents) / 100 AS revenue,
    100 * sum(cents) / nullif(sum(listed), 0) AS realization_pct
FROM priced
WHERE quantity > 0 AND isfinite(price) AND price > 0
GROUP BY ALL
