WITH new_items AS (
    SELECT * FROM order_items ANTI JOIN order_item_changes USING (order_id, item_id)
    UNION ALL
    SELECT order_id, item_id, product_id, quantity, unit_price
    FROM order_item_changes
    QUALIFY row_number() OVER (PARTITION BY order_id, item_id ORDER BY change_id DESC) = 1
        AND change_type <> 'D'
)
SELECT * FROM new_items
