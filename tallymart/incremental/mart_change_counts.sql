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
    SELECT *, false AS is_new FROM order_items JOIN order_headers USING (order_id)
    UNION ALL
    SELECT *, true FROM new_items JOIN new_headers USING (order_id)
),
amounts AS (
    SELECT strftime(order_date, '%Y%m') AS order_month,
           bool_or(NOT is_new) AS in_old, bool_or(is_new) AS in_new,
           sum(quantity * unit_price::DECIMAL(20, 2)) FILTER (NOT is_new) AS old_amount,
           sum(quantity * unit_price::DECIMAL(20, 2)) FILTER (is_new) AS new_amount
    FROM both_sides
    JOIN products USING (product_id)
    JOIN product_categories USING (category_id)
    WHERE order_date IS NOT NULL
    GROUP BY customer_id, coalesce(salesman_id, 0), product_id, order_month
)
SELECT order_month,
       count(*) FILTER (NOT in_old) AS process_insert_cnt,
       count(*) FILTER (in_old AND in_new
                        AND old_amount IS DISTINCT FROM new_amount) AS process_update_cnt,
       count(*) FILTER (NOT in_new) AS process_delete_cnt,
       process_insert_cnt + process_update_cnt + process_delete_cnt AS process_total_cnt
FROM amounts
GROUP BY order_month
