WITH lines AS (
    SELECT *, coalesce(quantity * unit_price::DECIMAL(20, 2), 0)::DECIMAL(38, 4) AS amount
    FROM order_items
    JOIN products USING (product_id)
    JOIN product_categories USING (category_id)
    LEFT JOIN order_headers USING (order_id)
    WHERE order_date IS NOT NULL AND salesman_id <> 0
),
months AS (
    SELECT salesman_id, date_trunc('month', order_date) AS month_start, sum(amount) AS amount
    FROM lines
    GROUP BY ALL
)
SELECT salesman_id, strftime(month_start, '%Y%m') AS order_month,
       CASE WHEN employee_id IS NOT NULL
            THEN concat_ws(' ', first_name, last_name) END AS salesman_name,
       amount,
       sum(amount) OVER (PARTITION BY salesman_id, year(month_start)
                         ORDER BY month_start) AS ytd_amount,
       rank() OVER (PARTITION BY month_start ORDER BY amount DESC) AS sales_rank
FROM months
LEFT JOIN employees ON employee_id = salesman_id
