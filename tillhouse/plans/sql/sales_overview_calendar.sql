FROM {{sales_overview}}
WHERE year(transaction_date) BETWEEN 2020 AND 2023
