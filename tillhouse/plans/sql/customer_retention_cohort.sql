WITH visits AS (
    SELECT DISTINCT
        customer_id, month_start, min(month_start) OVER (PARTITION BY customer_id) AS cohort_month
    FROM {{described_orders}}
    WHERE customer_id IS NOT NULL AND month_start IS NOT NULL
), counts AS (
    SELECT
        cohort_month, date_diff('month', cohort_month, month_start) AS k, count(*) AS n,
        max(count(*)) OVER (PARTITION BY cohort_month) AS size
    FROM visits
    GROUP BY cohort_month, month_start
), rates AS (
    SELECT cohort_month, k, (20000 * n + size) // (2 * size) AS rate FROM counts WHERE k <= 12
), cohorts AS (
    SELECT
        cohort_month,
        map_from_entries(list((k, rate / 100))) AS pct,
        sum(rate) FILTER (k > 0) AS total,
        nullif(count(*) - 1, 0) AS months,
        max(rate) FILTER (k > 0) AS best
    FROM rates
    GROUP BY ALL
)
SELECT
    cohorts.cohort_month,
    pct[0] AS month_0, pct[1] AS month_1, pct[2] AS month_2, pct[3] AS month_3, pct[4] AS month_4,
    pct[5] AS month_5, pct[6] AS month_6, pct[7] AS month_7, pct[8] AS month_8, pct[9] AS month_9,
    pct[10] AS month_10, pct[11] AS month_11, pct[12] AS month_12,
    (2 * total + months) // (2 * months) / 100 AS avg_retention_1_12,
    k AS best_month,
    best / 100 AS best_retention
FROM cohorts
LEFT JOIN rates ON rates.cohort_month = cohorts.cohort_month AND rate = best AND k > 0
