SELECT * REPLACE (
    if(price < 0, 0, price) AS price,
    greatest(stock_quantity, 0) AS stock_quantity,
    if(rating BETWEEN 0 AND 5, rating, 0) AS rating
)
FROM raw_product
