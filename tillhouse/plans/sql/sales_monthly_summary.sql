SELECT
    year(month_start) AS year,
    month(month_start) AS month_number,
    strftime(month_start, '%b') AS month_name,
    sum(cents) / 100 AS total_revenue,
    sum(quantity)::BIGINT AS total_units_sold,
    count(*) AS total_transactions
FROM {{described_orders}}
WHERE month_start IS NOT NULL
GROUP BY month_start
