WITH RECURSIVE holders AS (
    SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS address
    FROM raw_customer
    WHERE customer_id IS NOT NULL AND address LIKE '%@%' AND address NOT LIKE '%.invalid'
), reached AS (
    SELECT DISTINCT customer_id, customer_id AS master FROM raw_customer
    UNION
    SELECT customer_id, master
    FROM holders JOIN (
        SELECT address, min(master) AS master
        FROM reached JOIN holders USING (customer_id)
        GROUP BY address
    ) USING (address)
    WHERE master < customer_id
)
SELECT
    customer_id,
    min(master) AS master_customer_id,
    count(*) OVER (PARTITION BY min(master)) AS group_size
FROM reached
WHERE customer_id IS NOT NULL
GROUP BY customer_id
