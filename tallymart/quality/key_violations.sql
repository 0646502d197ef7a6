WITH key_values (table_name, key_name, key_value) AS (
    SELECT 'order_headers', 'order_id', order_id::VARCHAR FROM order_headers
    UNION ALL SELECT 'order_items', 'order_id,item_id', order_id || ',' || item_id FROM order_items
    UNION ALL SELECT 'customers', 'customer_id', customer_id::VARCHAR FROM customers
    UNION ALL SELECT 'employees', 'employee_id', employee_id::VARCHAR FROM employees
    UNION ALL SELECT 'products', 'product_id', product_id::VARCHAR FROM products
    UNION ALL SELECT 'product_categories', 'category_id', category_id::VARCHAR
              FROM product_categories
    UNION ALL SELECT 'collection_entries', 'uuid', lower(uuid) FROM collection_entries
    UNION ALL SELECT 'collection_entries', 'name', name FROM collection_entries
)
SELECT *, CASE WHEN key_value IS NULL THEN 'null' ELSE 'repeated' END AS violation,
       count(*) AS row_count
FROM key_values
GROUP BY table_name, key_name, key_value
HAVING key_value IS NULL OR count(*) > 1
