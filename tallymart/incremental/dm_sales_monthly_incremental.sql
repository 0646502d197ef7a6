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
months AS (
    SELECT customer_id, coalesce(salesman_id, 0) AS salesman_id, product_id,
           date_trunc('month', order_date) AS month_start,
           sum(quantity * unit_price::DECIMAL(20, 2)) AS amount
    FROM new_items
    JOIN products USING (product_id)
    JOIN product_categories USING (category_id)
    JOIN new_headers USING (order_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, salesman_id, product_id, strftime(month_start, '%Y%m') AS order_month,
       amount AS curr_mm_amount,
       coalesce(sum(amount) OVER month_before, 0) AS prev_mm_amount,
       sum(amount) OVER year_so_far AS curr_mm_accm_amount,
       sum(amount) OVER year_so_far - amount AS prev_mm_accm_amount
FROM months
WINDOW month_before AS (PARTITION BY customer_id, salesman_id, product_id
                        ORDER BY year(month_start) * 12 + month(month_start)
                        RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING),
       year_so_far AS (PARTITION BY customer_id, salesman_id, product_id, year(month_start)
                       ORDER BY month_start)
