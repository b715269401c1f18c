-- Each silver table's size before and after the landed files are merged.
SELECT
    'customer' AS entity,
    (SELECT count(*) FROM {{dim_customer}}) AS rows_before,
    count(*) AS silver_rows,
    count(*) FILTER (last_updated_timestamp = '2024-02-01') AS landed_silver_rows,
    coalesce(sum(total_purchases), 0)::BIGINT AS control_total
FROM {{dim_customer_refresh}}
UNION ALL
SELECT
    'product', (SELECT count(*) FROM {{dim_product}}), count(*),
    count(*) FILTER (last_updated_timestamp = '2024-02-01'),
    coalesce(sum(stock_quantity), 0)::BIGINT
FROM {{dim_product_refresh}}
UNION ALL
SELECT
    'order', (SELECT count(*) FROM {{fact_orders}}), count(*),
    count(*) FILTER (last_updated_timestamp = '2024-02-01'),
    coalesce(sum(quantity), 0)::BIGINT
FROM {{fact_orders_refresh}}
