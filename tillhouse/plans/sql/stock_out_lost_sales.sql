WITH episodes AS (
    SELECT
        product_id, episode_number, started_at::DATE AS start_date,
        if(latest IS NULL, 0, greatest(least(ended_at::DATE, latest + 1) - start_date, 0))
            AS days_out
    FROM {{stream_stock_outs}}, (SELECT max(transaction_date) AS latest FROM {{current_orders}})
), sales AS (
    SELECT
        product_id, episode_number, start_date, days_out,
        sum(if(start_date - transaction_date BETWEEN 1 AND 30, cents, 0)) AS earlier,
        sum(if(transaction_date - start_date BETWEEN 0 AND days_out - 1, cents, 0)) AS meanwhile
    FROM episodes LEFT JOIN {{current_orders}} USING (product_id)
    GROUP BY ALL
)
SELECT
    product_id, episode_number, start_date, days_out,
    earlier / 100 AS revenue_before,
    meanwhile / 100 AS revenue_during,
    greatest((earlier * days_out + 15) // 30 - meanwhile, 0) / 100 AS lost_revenue
FROM sales
