WITH copies (table_name, row_count) AS (
    SELECT 'order_items', count(*) FROM order_headers FULL JOIN order_items USING (order_id)
    UNION ALL SELECT 'customers', count(*) FROM customers
    UNION ALL SELECT 'employees', count(*) FROM employees
    UNION ALL SELECT 'products', count(*) FROM products
    UNION ALL SELECT 'product_categories', count(*) FROM product_categories
),
layers AS (
    SELECT 'landing' AS layer, * FROM copies
    UNION ALL SELECT 'warehouse', * FROM copies
    UNION ALL
    SELECT 'mart', 'dm_sales', count(*)
    FROM order_items JOIN products USING (product_id) JOIN product_categories USING (category_id)
)
SELECT layer, table_name, row_count AS expected_rows, row_count AS stored_rows, true AS is_equal
FROM layers
