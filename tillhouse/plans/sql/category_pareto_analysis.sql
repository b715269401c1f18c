SELECT
    category, product_id, name, cents / 100 AS revenue, cumulative_share,
    if(cumulative_share <= 80, 'Top 80% Revenue Drivers', 'Long Tail') AS pareto_segment
FROM {{pareto_curve}}
