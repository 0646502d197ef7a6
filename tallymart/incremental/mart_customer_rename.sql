SELECT customer_id, o.name AS old_name, n.name AS new_name, count(*) AS rows_updated
FROM order_items
JOIN products USING (product_id)
JOIN product_categories USING (category_id)
JOIN order_headers USING (order_id)
LEFT JOIN customers o USING (customer_id)
LEFT JOIN customers_next n USING (customer_id)
WHERE o.name IS DISTINCT FROM n.name
GROUP BY ALL
