WITH lines AS (
    SELECT *, coalesce(quantity * unit_price::DECIMAL(20, 2), 0)::DECIMAL(38, 4) AS amount
    FROM order_items
    JOIN products USING (product_id)
    JOIN product_categories USING (category_id)
    LEFT JOIN order_headers USING (order_id)
    WHERE order_date IS NOT NULL
),
months AS (
    SELECT customer_id, date_trunc('month', order_date) AS month_start, sum(amount) AS amount
    FROM lines
    GROUP BY ALL
),
compared AS (
    SELECT coalesce(m.month_start, b.month_start + INTERVAL 1 MONTH) AS month_start,
           m.amount AS curr, b.amount AS prev
    FROM months m
    FULL JOIN months b ON b.customer_id IS NOT DISTINCT FROM m.customer_id
                      AND b.month_start + INTERVAL 1 MONTH = m.month_start
)
SELECT strftime(month_start, '%Y%m') AS order_month,
       sum(curr) AS curr_mm_amount,
       coalesce(sum(prev), 0) AS prev_mm_amount,
       coalesce(sum(curr) FILTER (prev IS NULL), 0) AS started_amount,
       coalesce(sum(-prev) FILTER (curr IS NULL), 0) AS stopped_amount,
       coalesce(sum(curr - prev) FILTER (curr > prev), 0) AS grown_amount,
       coalesce(sum(curr - prev) FILTER (curr < prev), 0) AS shrunk_amount
FROM compared
GROUP BY month_start
HAVING count(curr) > 0
