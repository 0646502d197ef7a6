WITH lines AS (
    SELECT *, coalesce(quantity * unit_price::DECIMAL(20, 2), 0)::DECIMAL(38, 4) AS amount
    FROM order_items
    JOIN products USING (product_id)
    JOIN product_categories USING (category_id)
    LEFT JOIN order_headers USING (order_id)
    WHERE order_date IS NOT NULL
),
months AS (
    SELECT category_id, category_name, date_trunc('month', order_date) AS month_start,
           count(*) AS line_count, count(DISTINCT customer_id) AS customer_count,
           sum(amount) AS amount
    FROM lines
    GROUP BY ALL
)
SELECT m.category_id, strftime(m.month_start, '%Y%m') AS order_month, m.category_name,
       m.line_count, m.customer_count, m.amount AS curr_mm_amount,
       coalesce(b.amount, 0) AS prev_mm_amount,
       sum(m.amount) OVER year_so_far AS curr_mm_accm_amount,
       sum(m.amount) OVER year_so_far - m.amount AS prev_mm_accm_amount
FROM months m
LEFT JOIN months b
       ON b.category_id = m.category_id AND b.month_start = m.month_start - INTERVAL 1 MONTH
WINDOW year_so_far AS (PARTITION BY m.category_id, year(m.month_start) ORDER BY m.month_start)
