WITH declared (table_name, column_name, column_type) AS (
    SELECT 'order_headers', column_name, column_type FROM (DESCRIBE order_headers)
    UNION ALL
    SELECT 'order_items', column_name, column_type FROM (DESCRIBE order_items)
    UNION ALL
    SELECT 'customers', column_name, column_type FROM (DESCRIBE customers)
    UNION ALL
    SELECT 'employees', column_name, column_type FROM (DESCRIBE employees)
    UNION ALL
    SELECT 'products', column_name, column_type FROM (DESCRIBE products)
    UNION ALL
    SELECT 'product_categories', column_name, column_type FROM (DESCRIBE product_categories)
),
cells (table_name, column_name, cell) AS (
    SELECT 'order_headers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_headers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_items)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM customers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'employees', * FROM (SELECT COLUMNS(*)::VARCHAR FROM employees)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'product_categories', * FROM (SELECT COLUMNS(*)::VARCHAR FROM product_categories)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
       row_count - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
       CASE WHEN column_type = 'VARCHAR'
            THEN count(*) FILTER (replace(cell, ' ', '') = '') END AS blank_count,
       CASE WHEN column_type = 'VARCHAR' THEN max(length(cell))::INT END AS max_chars,
       CASE WHEN column_type = 'VARCHAR' THEN max(strlen(cell))::INT END AS max_bytes
FROM declared
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, column_type
