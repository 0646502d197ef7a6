WITH new_headers AS (
    SELECT * FROM order_headers ANTI JOIN order_header_changes USING (order_id)
    UNION ALL
    SELECT order_id, customer_id, salesman_id, order_date
    FROM order_header_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
        AND change_type <> 'D'
),
new_items AS (
    SELECT * FROM order_items ANTI JOIN order_item_changes USING (order_id, item_id)
    UNION ALL
    SELECT order_id, item_id, product_id, quantity, unit_price
    FROM order_item_changes
    QUALIFY row_number() OVER (PARTITION BY order_id, item_id ORDER BY change_id DESC) = 1
        AND change_type <> 'D'
),
stored AS (
    SELECT * FROM order_items LEFT JOIN order_headers USING (order_id)
    WHERE order_date IS NULL OR order_date < TIMESTAMP '2025-10-01'
    UNION ALL
    SELECT * FROM new_items JOIN new_headers USING (order_id)
    WHERE order_date >= TIMESTAMP '2025-10-01'
)
SELECT strftime(order_date, '%Y%m') AS order_month, count(*) AS line_count,
       coalesce(sum(quantity * unit_price::DECIMAL(20, 2)), 0) AS amount
FROM stored
JOIN products USING (product_id)
JOIN product_categories USING (category_id)
GROUP BY ALL
