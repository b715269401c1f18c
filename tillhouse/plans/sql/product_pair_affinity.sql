WITH links AS (
    SELECT *, count(DISTINCT customer_id) OVER () AS n FROM {{purchase_links}}
    QUALIFY buyers >= greatest(3, n / 1000)
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS shared_buyers,
    a.buyers AS buyers_a,
    b.buyers AS buyers_b,
    count(*) / a.buyers AS confidence_ab,
    count(*) / b.buyers AS confidence_ba,
    count(*) * a.n / (a.buyers * b.buyers) AS lift
FROM links AS a JOIN links AS b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers, a.n
HAVING count(*) >= greatest(3, a.n / 1000)
