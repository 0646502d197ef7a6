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
old_lines AS (SELECT * FROM order_items LEFT JOIN order_headers USING (order_id)),
new_lines AS (SELECT * FROM new_items LEFT JOIN new_headers USING (order_id)),
differences AS (
    SELECT *, false AS is_added FROM (FROM old_lines EXCEPT ALL FROM new_lines)
    UNION ALL
    SELECT *, true FROM (FROM new_lines EXCEPT ALL FROM old_lines)
),
priced AS (
    SELECT *, quantity * unit_price::DECIMAL(20, 2) AS amount
    FROM differences JOIN products USING (product_id) JOIN product_categories USING (category_id)
)
SELECT strftime(order_date, '%Y%m') AS order_month,
       count(*) FILTER (NOT is_added) AS lines_removed, count(*) FILTER (is_added) AS lines_added,
       coalesce(sum(amount) FILTER (NOT is_added), 0) AS amount_removed,
       coalesce(sum(amount) FILTER (is_added), 0) AS amount_added,
       amount_added - amount_removed AS net_amount
FROM priced
GROUP BY order_month
