WITH order_rows AS (SELECT * FROM order_headers FULL JOIN order_items USING (order_id)),
filled AS (
    SELECT 'order_items' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM order_rows
    UNION ALL BY NAME
    SELECT 'customers' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM customers
    UNION ALL BY NAME
    SELECT 'employees' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM employees
    UNION ALL BY NAME
    SELECT 'products' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM products
    UNION ALL BY NAME
    SELECT 'product_categories' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM product_categories
)
SELECT table_name, column_name, row_count, row_count - filled_count AS null_count
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count))
      INTO NAME column_name VALUE filled_count)
