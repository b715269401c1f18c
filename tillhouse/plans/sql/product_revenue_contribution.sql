SELECT
    product_id, name, category,
    cents / 100 AS revenue,
    (20000 * running + total) // nullif(2 * total, 0) / 100 AS cumulative_share
FROM (
    SELECT *, sum(cents) OVER (ORDER BY cents DESC) AS running, sum(cents) OVER () AS total
    FROM {{product_cents}}
)
