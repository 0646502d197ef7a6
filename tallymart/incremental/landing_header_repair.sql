WITH new_headers AS (
    SELECT * FROM order_headers ANTI JOIN order_header_changes USING (order_id)
    UNION ALL
    SELECT order_id, customer_id, salesman_id, order_date
    FROM order_header_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
        AND change_type <> 'D'
)
SELECT order_id, customer_id, salesman_id, order_date, item_id, product_id, quantity, unit_price
FROM new_headers
FULL JOIN order_items USING (order_id)
