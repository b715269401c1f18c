-- One row per order, with the days from its date to the latest order date.
SELECT * EXCLUDE (from_latest), max(transaction_date) OVER () - transaction_date AS days_ago
FROM {{order_versions}}
WHERE from_latest = 1
