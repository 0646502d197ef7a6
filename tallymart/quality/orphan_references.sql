WITH unmatched (table_name, column_name, missing_id) AS (
    SELECT 'order_items', 'order_id', order_id
    FROM order_items ANTI JOIN order_headers USING (order_id)
    UNION ALL
    SELECT 'order_headers', 'order_id', order_id
    FROM order_headers ANTI JOIN order_items USING (order_id)
    UNION ALL
    SELECT 'order_items', 'product_id', product_id
    FROM order_items ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'order_headers', 'customer_id', customer_id
    FROM order_headers ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'order_headers', 'salesman_id', salesman_id
    FROM order_headers ANTI JOIN employees ON employee_id = salesman_id
    UNION ALL
    SELECT 'products', 'category_id', category_id
    FROM products ANTI JOIN product_categories USING (category_id)
)
SELECT *, count(*) AS row_count FROM unmatched WHERE missing_id IS NOT NULL GROUP BY ALL
