SELECT
    transaction_id, transaction_date, customer_id, product_id, quantity, store_type,
    payment_method, total_amount, country, customer_type, gender, age, product_name, category,
    brand, price, year(listed) AS year, quarter(listed) AS quarter, month(listed) AS month_num
FROM (
    SELECT *, if(year(transaction_date) BETWEEN 2020 AND 2023, transaction_date, NULL) AS listed
    FROM {{described_orders}}
)
