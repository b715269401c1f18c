-- Each product's place in its category, and the share of revenue down to that place.
SELECT
    *,
    row_number() OVER so_far AS place,
    count(*) OVER whole AS products,
    (20000 * sum(cents) OVER so_far + sum(cents) OVER whole)
        // nullif(2 * sum(cents) OVER whole, 0) / 100 AS cumulative_share
FROM {{product_cents}}
WINDOW
    whole AS (PARTITION BY category),
    so_far AS (PARTITION BY category ORDER BY cents DESC, product_id)
