-- Three scorings: of all dated orders, and of those up to the end of 2022 and of 2023.
WITH measures AS (
    SELECT
        scoring, customer_id, min(as_of - transaction_date) AS recency, count(*) AS frequency,
        sum(cents) AS cents
    FROM {{current_orders}}
    JOIN (VALUES
        ('all', DATE '2023-12-31', DATE 'infinity'),
        ('2022', DATE '2022-12-31', DATE '2022-12-31'),
        ('2023', DATE '2023-12-31', DATE '2023-12-31')
    ) AS scorings (scoring, as_of, last_day) ON transaction_date <= last_day
    GROUP BY ALL
), scores AS (
    SELECT
        *,
        ntile(5) OVER (PARTITION BY scoring ORDER BY -recency, customer_id NULLS LAST) AS r,
        ntile(5) OVER (PARTITION BY scoring ORDER BY frequency, customer_id NULLS LAST) AS f,
        ntile(5) OVER (PARTITION BY scoring ORDER BY cents, customer_id NULLS LAST) AS m
    FROM measures
)
SELECT
    *,
    concat(r, f, m) AS code,
    CASE
        WHEN code GLOB '[45][45][45]' THEN 'Champions'
        WHEN code GLOB '[45][45]?' THEN 'Loyal Customers'
        WHEN code GLOB '[45][12]?' THEN 'New Customers'
        WHEN code GLOB '??[45]' THEN 'Big Spenders'
        WHEN code GLOB '[12][45]?' THEN 'At Risk'
        WHEN code GLOB '[12][12][12]' THEN 'Lost Customers'
        ELSE 'Regular Customers'
    END AS customer_segment
FROM scores
WHERE customer_id IS NOT NULL
