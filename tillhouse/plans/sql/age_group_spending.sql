SELECT
    coalesce(['18-24', '25-34', '35-44', '45-54'][(age - 5) // 10], '55+') AS customer_age_bracket,
    sum(cents) / 100 AS total_spend,
    (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS avg_spend
FROM {{described_orders}}
WHERE has_customer
GROUP BY ALL
