WITH lags AS (
    SELECT
        *,
        (min(ingestion_timestamp) OVER (PARTITION BY transaction_id))::DATE - transaction_date
            AS days
    FROM {{order_versions}}
)
SELECT
    date_trunc('month', transaction_date)::DATE AS month_start,
    store_type,
    count(*) AS order_count,
    count(*) FILTER (days > 1) AS late_orders,
    list_sort(list(days))[(count(*) + 1) // 2] AS median_lag_days,
    list_sort(list(days))[(99 * count(*) + 99) // 100] AS p99_lag_days,
    max(days) AS max_lag_days
FROM lags
WHERE from_latest = 1 AND days IS NOT NULL
GROUP BY month_start, store_type
