WITH lines AS (
    SELECT *, coalesce(quantity * unit_price::DECIMAL(20, 2), 0)::DECIMAL(38, 4) AS amount
    FROM order_items
    JOIN products USING (product_id)
    JOIN product_categories USING (category_id)
    LEFT JOIN order_headers USING (order_id)
)
SELECT customer_id, coalesce(salesman_id, 0) AS salesman_id, product_id,
       strftime(order_date, '%Y%m') AS order_month, count(*) AS line_count,
       sum(l.amount) AS amount,
       sum(l.amount) - max(l.amount) AS min_prev_total,
       sum(l.amount) - min(l.amount) AS max_prev_total
FROM lines l
GROUP BY ALL
HAVING count(DISTINCT l.amount) > 1
