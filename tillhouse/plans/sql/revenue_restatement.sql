WITH versions AS (
    SELECT
        *,
        date_trunc('month', transaction_date)::DATE AS month_start,
        month_start + INTERVAL '1 month 1 day' AS closed_at,
        lag(ingestion_timestamp) OVER (PARTITION BY transaction_id ORDER BY from_latest)
            AS replaced_at,
        ingestion_timestamp < closed_at AND (replaced_at < closed_at) IS NOT TRUE AS reported
    FROM {{order_versions}}
)
SELECT
    month_start,
    count(*) FILTER (reported) AS reported_orders,
    sum(if(reported, cents, 0)) / 100 AS reported_revenue,
    count(*) FILTER (from_latest = 1) AS current_orders,
    sum(if(from_latest = 1, cents, 0)) / 100 AS current_revenue,
    sum(if(from_latest = 1, cents, 0) - if(reported, cents, 0)) / 100 AS revenue_change
FROM versions
WHERE month_start IS NOT NULL AND (reported OR from_latest = 1)
GROUP BY ALL
