SELECT entity, bronze_rows, bronze_files, silver_rows, landed_silver_rows, control_total
FROM {{refreshed_silver_totals}} JOIN {{refreshed_bronze_totals}} USING (entity)
