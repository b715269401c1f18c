WITH sold AS (
    SELECT year(transaction_date) AS year, product_id, sum(cents) AS r, sum(quantity) AS q
    FROM {{current_orders}} SEMI JOIN {{current_products}} USING (product_id)
    WHERE transaction_date IS NOT NULL AND quantity > 0
    GROUP BY ALL
), compared AS (
    FROM sold
    FULL JOIN (SELECT year + 1 AS year, product_id, r AS r0, q AS q0 FROM sold)
        USING (year, product_id)
), effects AS (
    SELECT
        year, category,
        coalesce(sum(r0), 0) AS earlier,
        sum(if(r0 IS NULL, r, 0)) AS gained,
        sum(if(r IS NULL, r0, 0)) AS lost,
        coalesce(sum(sign(q - q0) * ((2 * abs(q - q0) * r0 + q0) // (2 * q0))), 0) AS volume,
        coalesce(sum(r), 0) AS later
    FROM compared JOIN {{current_products}} USING (product_id)
    WHERE year IN (SELECT year FROM sold)
    GROUP BY ALL
)
SELECT
    year, category, earlier / 100 AS prior_revenue, gained / 100 AS new_revenue,
    lost / 100 AS lost_revenue, volume / 100 AS volume_effect,
    (later - earlier - gained - volume + lost) / 100 AS price_effect, later / 100 AS revenue
FROM effects
