SELECT
    category,
    cents / 100 AS revenue,
    (20000 * cents + total) // nullif(2 * total, 0) / 100 AS revenue_share_percentage
FROM (
    SELECT category, sum(cents) AS cents, sum(sum(cents)) OVER () AS total
    FROM {{product_cents}}
    GROUP BY category
)
