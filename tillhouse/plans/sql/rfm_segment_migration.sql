WITH scorings AS {{rfm_scorings}}
SELECT
    earlier.customer_segment AS from_segment,
    later.customer_segment AS to_segment,
    count(*) AS customers,
    coalesce(sum(spent.cents), 0) / 100 AS revenue_between
FROM (FROM scorings WHERE scoring = '2023') AS later
LEFT JOIN (FROM scorings WHERE scoring = '2022') AS earlier USING (customer_id)
LEFT JOIN (
    SELECT customer_id, sum(cents) AS cents
    FROM {{current_orders}}
    WHERE year(transaction_date) = 2023
    GROUP BY ALL
) AS spent USING (customer_id)
GROUP BY ALL
