WITH RECURSIVE links AS {{purchase_links}}, edges AS (
    SELECT true AS is_product, product_id AS id, customer_id AS neighbour FROM links
    UNION ALL
    SELECT false, customer_id, product_id FROM links
), scores AS (
    SELECT 0 AS step, is_product, id, count(*) AS degree, count(*) OVER () AS n, 1 / n AS score
    FROM edges
    GROUP BY is_product, id
    UNION ALL
    SELECT step + 1, NOT is_product, neighbour, count(*), n, 0.15 / n + 0.85 * sum(score / degree)
    FROM scores JOIN edges USING (is_product, id)
    WHERE step < 20
    GROUP BY step, is_product, neighbour, n
)
SELECT id AS product_id, degree AS buyers, score FROM scores WHERE step = 20 AND is_product
