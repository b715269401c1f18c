WITH segments AS (
    SELECT customer_segment, sum(cents) AS cents, count(*) AS n
    FROM {{rfm_scorings}}
    WHERE scoring = 'all'
    GROUP BY ALL
)
SELECT
    customer_segment,
    cents / 100 AS segment_revenue,
    n AS customers,
    (20000 * n + all_n) // (2 * all_n) / 100 AS customer_segment_pct,
    (20000 * cents + all_cents) // nullif(2 * all_cents, 0) / 100 AS revenue_pct
FROM (SELECT *, sum(n) OVER () AS all_n, sum(cents) OVER () AS all_cents FROM segments)
