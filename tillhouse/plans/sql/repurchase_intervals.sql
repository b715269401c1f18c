WITH gaps AS (
    SELECT *, lead(days_ago) OVER (PARTITION BY customer_id ORDER BY days_ago) - days_ago AS gap
    FROM (SELECT DISTINCT customer_id, days_ago FROM {{current_orders}})
    WHERE customer_id IS NOT NULL AND days_ago IS NOT NULL
)
SELECT
    customer_id,
    count(*) AS purchase_days,
    avg(gap) AS mean_gap_days,
    median(gap) AS median_gap_days,
    max(gap) AS max_gap_days,
    min(days_ago) AS days_since_last,
    min(days_ago) > max(gap) AS is_overdue
FROM gaps
GROUP BY customer_id
HAVING count(*) >= 2
