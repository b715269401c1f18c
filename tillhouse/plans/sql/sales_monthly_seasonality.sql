WITH months AS (
    SELECT
        strftime(transaction_date, '%b') AS month_name,
        sum(cents) / 100 / count(DISTINCT year(transaction_date)) AS average_monthly_revenue,
        100 * average_monthly_revenue / nullif(sum(average_monthly_revenue) OVER (), 0) AS share
    FROM {{current_orders}}
    WHERE transaction_date IS NOT NULL
    GROUP BY month_name
)
SELECT
    * EXCLUDE (share),
    round(share::DECIMAL(18, 11), 2)::DOUBLE AS percentage_revenue,
    rank() OVER (ORDER BY percentage_revenue DESC) AS monthly_revenue_rank
FROM months
