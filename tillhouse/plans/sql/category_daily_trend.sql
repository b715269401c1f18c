WITH sold AS (
    SELECT category, transaction_date, sum(cents) AS cents
    FROM {{described_orders}}
    WHERE has_product AND year(transaction_date) BETWEEN 2020 AND 2023
    GROUP BY ALL
), grid AS (
    SELECT category, DATE '2020-01-01' + unnest(range(1461))::INT AS date_day
    FROM (SELECT DISTINCT category FROM sold)
), days AS (
    SELECT grid.*, coalesce(cents, 0) AS cents
    FROM grid LEFT JOIN sold
        ON sold.category IS NOT DISTINCT FROM grid.category AND transaction_date = date_day
)
SELECT
    category,
    date_day,
    cents / 100 AS revenue,
    sum(cents) OVER (by_day ROWS 6 PRECEDING) / 100 AS revenue_7d,
    sum(cents) OVER (by_day ROWS 27 PRECEDING) / 100 AS revenue_28d,
    sum(cents) OVER (PARTITION BY category, year(date_day) ORDER BY date_day) / 100 AS revenue_ytd,
    lag(cents, 364) OVER by_day / 100 AS revenue_prior_year
FROM days
WINDOW by_day AS (PARTITION BY category ORDER BY date_day)
