WITH landed AS (
    SELECT strftime(order_date, '%Y%m') AS order_month, item_id IS NOT NULL AS is_line,
           k.category_id IS NOT NULL AS in_mart, quantity * unit_price::DECIMAL(20, 2) AS amount
    FROM order_headers
    FULL JOIN order_items USING (order_id)
    LEFT JOIN products p USING (product_id)
    LEFT JOIN product_categories k ON k.category_id = p.category_id
)
SELECT order_month, count(*) AS landing_rows,
       count(*) FILTER (NOT is_line) AS header_only_rows,
       count(*) FILTER (is_line AND NOT in_mart) AS dropped_lines,
       count(*) FILTER (in_mart) AS mart_rows,
       coalesce(sum(amount), 0) AS landing_amount,
       coalesce(sum(amount) FILTER (NOT in_mart), 0) AS dropped_amount,
       coalesce(sum(amount) FILTER (in_mart), 0) AS mart_amount
FROM landed
GROUP BY order_month
