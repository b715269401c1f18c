FROM raw_order
WHERE transaction_id IS NOT NULL AND isfinite(total_amount) AND total_amount > 0
