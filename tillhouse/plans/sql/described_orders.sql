-- Every order with whatever is known about its customer and product.
SELECT
    orders.*,
    date_trunc('month', transaction_date)::DATE AS month_start,
    customers.customer_id IS NOT NULL AS has_customer,
    customers.name AS customer_name, country, customer_type, gender, age,
    products.product_id IS NOT NULL AS has_product,
    products.name AS product_name, category, brand, price
FROM {{current_orders}} AS orders
LEFT JOIN {{current_customers}} AS customers ON customers.customer_id = orders.customer_id
LEFT JOIN {{current_products}} AS products ON products.product_id = orders.product_id
