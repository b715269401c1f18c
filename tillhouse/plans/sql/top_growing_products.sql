FROM {{product_revenue_growth}}
WHERE product_status = 'Growing'
