SELECT customer_id, coalesce(salesman_id, 0) AS salesman_id, product_id,
       strftime(order_date, '%Y%m') AS order_month, count(*) AS line_count,
       sum(quantity * unit_price::DECIMAL(20, 2)) AS curr_mm_amount
FROM order_items
JOIN products USING (product_id)
JOIN product_categories USING (category_id)
JOIN order_headers USING (order_id)
WHERE order_date IS NOT NULL
GROUP BY ALL
