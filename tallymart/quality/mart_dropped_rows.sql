SELECT order_id, customer_id, salesman_id, order_date, item_id, i.product_id, quantity, unit_price,
       CASE WHEN item_id IS NULL THEN 'no_lines'
            WHEN i.product_id IS NULL THEN 'null_product'
            WHEN p.product_id IS NULL THEN 'unknown_product'
            WHEN p.category_id IS NULL THEN 'null_category'
            ELSE 'unknown_category' END AS reason
FROM order_headers
FULL JOIN order_items i USING (order_id)
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN product_categories k ON k.category_id = p.category_id
WHERE k.category_id IS NULL
