SELECT
    category,
    products,
    count(*) FILTER (cumulative_share <= 80) AS driver_products,
    ceil(products / 5)::BIGINT AS top_fifth_products,
    max(cumulative_share) FILTER (place <= ceil(products / 5)) AS top_fifth_revenue_pct,
    top_fifth_revenue_pct >= 80 AS rule_holds
FROM {{pareto_curve}}
GROUP BY category, products
