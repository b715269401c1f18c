WITH countries AS (
    SELECT country, count(DISTINCT customer_id) AS buyers, count(*) AS n, sum(cents) AS cents
    FROM {{described_orders}}
    WHERE has_customer
    GROUP BY ALL
)
SELECT
    country,
    buyers AS total_customers,
    n AS total_transactions,
    (2 * cents + n) // (2 * n) / 100 AS avg_order_value,
    cents / 100 AS total_revenue,
    (20000 * buyers + all_buyers) // (2 * all_buyers) / 100 AS percentage_total_customers,
    (20000 * cents + all_cents) // nullif(2 * all_cents, 0) / 100 AS percentage_total_revenue,
    rank() OVER (ORDER BY cents DESC) AS revenue_rank
FROM (SELECT *, sum(buyers) OVER () AS all_buyers, sum(cents) OVER () AS all_cents FROM countries)
