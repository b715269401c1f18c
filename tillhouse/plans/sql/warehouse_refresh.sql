SELECT
    entity,
    rows_loaded,
    silver_rows - rows_before AS rows_inserted,
    landed_silver_rows - rows_inserted AS rows_updated,
    silver_rows,
    printf(template, rows_inserted, rows_updated) AS message
FROM {{refreshed_silver_totals}}
JOIN {{refreshed_bronze_totals}} USING (entity)
JOIN {{merge_messages}} USING (entity)
