WITH days AS (
    SELECT unnest(range(make_date(y, 1, 1), make_date(y + 1, 1, 1), INTERVAL 1 DAY))::DATE AS d
    FROM (SELECT DISTINCT year(transaction_date) AS y FROM {{current_orders}})
)
SELECT
    d AS date_day, year(d) AS year, quarter(d) AS quarter, month(d) AS month_num,
    strftime(d, '%b') AS month_name, week(d) AS week_num, day(d) AS day_num
FROM days
