SELECT
    year(month_start) AS year,
    strftime(month_start, '%b') AS month_name,
    category,
    sum(cents) / 100 AS revenue
FROM {{described_orders}}
WHERE has_product AND month_start IS NOT NULL
GROUP BY month_start, category
QUALIFY sum(cents) = max(sum(cents)) OVER (PARTITION BY month_start)
