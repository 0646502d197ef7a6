SELECT i.order_id, i.item_id, h.customer_id, c.name AS customer_name,
       coalesce(h.salesman_id, 0) AS salesman_id,
       CASE WHEN e.employee_id IS NOT NULL
            THEN concat_ws(' ', e.first_name, e.last_name) END AS salesman_name,
       replace(regexp_replace(e.phone, '[0-9]', '*', 'g'), '.', '_') AS phone,
       e.job_title, h.order_date, i.product_id, p.product_name, p.description,
       p.category_id, k.category_name, i.quantity, i.unit_price
FROM order_items i
JOIN products p ON p.product_id = i.product_id
JOIN product_categories k ON k.category_id = p.category_id
LEFT JOIN order_headers h ON h.order_id = i.order_id
LEFT JOIN customers c ON c.customer_id = h.customer_id
LEFT JOIN employees e ON e.employee_id = coalesce(h.salesman_id, 0)
