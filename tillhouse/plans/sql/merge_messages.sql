SELECT entity, notice || ' Inserted: %d, Updated: %d' AS template
FROM (VALUES
    ('customer', 'Customer merge completed.'),
    ('product', 'Products processed.'),
    ('order', 'Orders processed.')
) AS notices (entity, notice)
