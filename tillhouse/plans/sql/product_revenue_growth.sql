WITH periods AS (
    SELECT
        product_id,
        product_name AS name,
        sum(cents) FILTER (days_ago <= 30) AS last_cents,
        sum(cents) FILTER (days_ago > 30) AS prev_cents
    FROM {{described_orders}}
    WHERE has_product AND days_ago <= 60
    GROUP BY ALL
)
SELECT
    product_id,
    name,
    coalesce(last_cents, 0) / 100 AS revenue_last_30,
    coalesce(prev_cents, 0) / 100 AS revenue_prev_30,
    (coalesce(last_cents, 0) - coalesce(prev_cents, 0)) / 100 AS revenue_increase,
    coalesce(
        ['Declining', 'Flat', 'Growing'][2 + sign(last_cents - prev_cents)],
        if(prev_cents IS NULL, 'Newly Selling', 'Discontinued')
    ) AS product_status
FROM periods
