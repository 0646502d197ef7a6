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
both_sides AS (
    SELECT *, false AS is_new FROM order_headers FULL JOIN order_items USING (order_id)
    UNION ALL
    SELECT *, true FROM new_headers FULL JOIN new_items USING (order_id)
)
SELECT * EXCLUDE (is_new),
       count(*) FILTER (NOT is_new) AS warehouse_copies, count(*) FILTER (is_new) AS source_copies
FROM both_sides
GROUP BY ALL
HAVING warehouse_copies <> source_copies
