WITH lines AS (
    SELECT *, coalesce(quantity * unit_price::DECIMAL(20, 2), 0)::DECIMAL(38, 4) AS amount
    FROM order_items
    JOIN products USING (product_id)
    JOIN product_categories USING (category_id)
    LEFT JOIN order_headers USING (order_id)
    WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
),
months AS (
    SELECT customer_id, date_trunc('month', order_date) AS month_start, sum(amount) AS amount
    FROM lines
    GROUP BY ALL
),
calendar AS (
    SELECT customer_id, make_date(order_year, unnest(range(1, 13)), 1) AS month_start
    FROM (SELECT DISTINCT customer_id, year(month_start) AS order_year FROM months)
)
SELECT c.customer_id, strftime(c.month_start, '%Y%m') AS order_month,
       coalesce(m.amount, 0) AS curr_mm_amount,
       coalesce(b.amount, 0) AS prev_mm_amount,
       sum(coalesce(m.amount, 0)) OVER year_so_far AS curr_mm_accm_amount,
       sum(coalesce(m.amount, 0)) OVER year_so_far - coalesce(m.amount, 0) AS prev_mm_accm_amount
FROM calendar c
LEFT JOIN months m ON m.customer_id = c.customer_id AND m.month_start = c.month_start
LEFT JOIN months b
       ON b.customer_id = c.customer_id AND b.month_start = c.month_start - INTERVAL 1 MONTH
WINDOW year_so_far AS (PARTITION BY c.customer_id, year(c.month_start) ORDER BY c.month_start)
