SELECT 'rfm_segmentation' AS mart_name, count(*) AS row_count FROM {{rfm_segmentation}}
UNION ALL SELECT 'rfm_revenue_concentration', count(*) FROM {{rfm_revenue_concentration}}
UNION ALL SELECT 'product_value_performance', count(*) FROM {{product_value_performance}}
UNION ALL SELECT 'product_revenue_contribution', count(*) FROM {{product_revenue_contribution}}
UNION ALL SELECT 'category_pareto_analysis', count(*) FROM {{category_pareto_analysis}}
UNION ALL SELECT 'monthly_top_revenue_category', count(*) FROM {{monthly_top_revenue_category}}
UNION ALL SELECT 'top_products_by_category', count(*) FROM {{top_products_by_category}}
UNION ALL SELECT 'category_revenue_share', count(*) FROM {{category_revenue_share}}
UNION ALL SELECT 'product_revenue_growth', count(*) FROM {{product_revenue_growth}}
UNION ALL SELECT 'top_growing_products', count(*) FROM {{top_growing_products}}
UNION ALL SELECT 'top_declining_products', count(*) FROM {{top_declining_products}}
UNION ALL SELECT 'customer_product_affinity', count(*) FROM {{customer_product_affinity}}
UNION ALL SELECT 'customer_segment_performance', count(*) FROM {{customer_segment_performance}}
UNION ALL SELECT 'age_group_spending', count(*) FROM {{age_group_spending}}
UNION ALL SELECT 'demographic_sales_drivers', count(*) FROM {{demographic_sales_drivers}}
UNION ALL SELECT 'inactive_customers_90_days', count(*) FROM {{inactive_customers_90_days}}
UNION ALL SELECT 'customer_retention_cohort', count(*) FROM {{customer_retention_cohort}}
UNION ALL SELECT 'customer_activity_trend', count(*) FROM {{customer_activity_trend}}
UNION ALL SELECT 'customer_lifecycle_snapshot', count(*) FROM {{customer_lifecycle_snapshot}}
UNION ALL SELECT 'daily_sales_analysis', count(*) FROM {{daily_sales_analysis}}
UNION ALL SELECT 'sales_overview', count(*) FROM {{sales_overview}}
UNION ALL SELECT 'sales_overview_calendar', count(*) FROM {{sales_overview_calendar}}
UNION ALL SELECT 'sales_yearly_summary', count(*) FROM {{sales_yearly_summary}}
UNION ALL SELECT 'sales_monthly_summary', count(*) FROM {{sales_monthly_summary}}
UNION ALL SELECT 'sales_monthly_seasonality', count(*) FROM {{sales_monthly_seasonality}}
UNION ALL SELECT 'payment_method_performance', count(*) FROM {{payment_method_performance}}
UNION ALL SELECT 'country_sales_performance', count(*) FROM {{country_sales_performance}}
