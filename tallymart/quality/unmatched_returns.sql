SELECT customer_id, product_id, order_date, order_id, item_id, quantity,
       -sum(quantity) OVER (PARTITION BY customer_id, product_id
                            ORDER BY order_date, order_id, item_id, quantity
                            ROWS UNBOUNDED PRECEDING) AS excess_units
FROM order_items
JOIN products USING (product_id)
JOIN product_categories USING (category_id)
JOIN order_headers USING (order_id)
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
QUALIFY quantity < 0 AND excess_units > 0
