SELECT order_id, customer_id, salesman_id, order_date, item_id, product_id, quantity, unit_price
FROM order_headers
FULL JOIN order_items USING (order_id)
