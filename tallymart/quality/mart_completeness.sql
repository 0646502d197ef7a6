SELECT strftime(order_date, '%Y%m') AS order_month, count(*) AS line_count,
       count(*) FILTER (h.order_id IS NULL) AS no_header,
       count(*) FILTER (h.customer_id IS NULL) AS no_customer,
       count(*) FILTER (h.customer_id IS NOT NULL AND c.customer_id IS NULL) AS unknown_customer,
       count(*) FILTER (coalesce(salesman_id, 0) = 0) AS no_salesman,
       count(*) FILTER (salesman_id <> 0 AND employee_id IS NULL) AS unknown_salesman,
       count(*) FILTER (quantity IS NULL OR unit_price IS NULL) AS no_amount,
       coalesce(sum(quantity * unit_price::DECIMAL(20, 2))
                FILTER (salesman_id = 0 OR employee_id IS NULL), 0) AS unassigned_amount
FROM order_items i
JOIN products USING (product_id)
JOIN product_categories USING (category_id)
LEFT JOIN order_headers h ON h.order_id = i.order_id
LEFT JOIN customers c ON c.customer_id = h.customer_id
LEFT JOIN employees ON employee_id = salesman_id
GROUP BY ALL
