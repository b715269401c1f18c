WITH layers AS (
    SELECT transaction_date, 'bronze' AS layer, 0 AS cents, false AS in_marts FROM raw_order
    UNION ALL SELECT transaction_date, 'valid', 0, false FROM {{clean_orders}}
    UNION ALL
    SELECT transaction_date, 'fact', cents, has_customer AND has_product FROM {{described_orders}}
)
SELECT
    date_trunc('month', transaction_date)::DATE AS month_start,
    count(*) FILTER (layer = 'bronze') AS bronze_rows,
    bronze_rows - count(*) FILTER (layer = 'valid') AS excluded_rows,
    count(*) FILTER (layer = 'valid') - count(*) FILTER (layer = 'fact') AS superseded_rows,
    count(*) FILTER (layer = 'fact') AS current_rows,
    sum(cents) / 100 AS fact_revenue,
    sum(if(in_marts, cents, 0)) / 100 AS mart_revenue,
    100 * sum(if(in_marts, cents, 0)) / nullif(sum(cents), 0) AS coverage_pct
FROM layers
GROUP BY month_start
