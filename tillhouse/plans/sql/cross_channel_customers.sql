WITH buyers AS (
    SELECT
        customer_id, country, string_agg(DISTINCT channel, '+' ORDER BY channel) AS channel_mix,
        count(*) AS n, sum(cents) AS cents
    FROM (SELECT *, lower(trim(store_type, ' ')) AS channel FROM {{described_orders}})
    WHERE has_customer AND channel <> ''
    GROUP BY ALL
)
SELECT
    country,
    channel_mix,
    count(*) AS customers,
    sum(n)::BIGINT AS order_count,
    sum(cents) / 100 AS revenue,
    (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS revenue_per_customer
FROM buyers
GROUP BY ALL
