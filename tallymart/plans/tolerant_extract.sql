WITH dimensions (table_name, row_count, column_count) AS (
    SELECT 'customers', count(*), 3 FROM customers
    UNION ALL SELECT 'employees', count(*), 6 FROM employees
    UNION ALL SELECT 'products', count(*), 4 FROM products
    UNION ALL SELECT 'product_categories', count(*), 2 FROM product_categories
),
sizes (store_name, table_name, row_count, column_count) AS (
    SELECT 'source', * FROM dimensions
    UNION ALL SELECT 'source', 'order_headers', count(*), 4 FROM order_headers
    UNION ALL SELECT 'source', 'order_items', count(*), 5 FROM order_items
    UNION ALL SELECT 'warehouse', * FROM dimensions
    UNION ALL SELECT 'warehouse', 'order_headers', NULL, NULL
    UNION ALL SELECT 'warehouse', 'order_items', count(*), 8
              FROM order_headers FULL JOIN order_items USING (order_id)
)
SELECT store_name, table_name, row_count IS NOT NULL AS is_found, row_count, column_count
FROM sizes
