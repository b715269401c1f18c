WITH counts AS (
    SELECT
        country,
        customer_status,
        count(*) AS customers,
        sum(spend_last_60::DECIMAL(30, 2))::DOUBLE AS spend_last_60,
        sum(spend_prev_60::DECIMAL(30, 2))::DOUBLE AS spend_prev_60,
        sum(count(*)) OVER (PARTITION BY country) AS total
    FROM {{customer_lifecycle_snapshot}} LEFT JOIN {{current_customers}} USING (customer_id)
    WHERE customer_id IS NOT NULL
    GROUP BY country, customer_status
)
SELECT * EXCLUDE (total), (20000 * customers + total) // (2 * total) / 100 AS customer_pct
FROM counts
