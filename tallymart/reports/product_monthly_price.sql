WITH lines AS (
    SELECT *, coalesce(quantity * unit_price::DECIMAL(20, 2), 0)::DECIMAL(38, 4) AS amount
    FROM order_items
    JOIN products USING (product_id)
    JOIN product_categories USING (category_id)
    LEFT JOIN order_headers USING (order_id)
    WHERE order_date IS NOT NULL AND quantity > 0 AND unit_price IS NOT NULL
),
months AS (
    SELECT product_id, date_trunc('month', order_date) AS month_start, sum(quantity) AS units,
           min(unit_price) AS min_price, max(unit_price) AS max_price,
           sum(amount)::DOUBLE / sum(quantity)::DOUBLE AS avg_price
    FROM lines
    GROUP BY ALL
)
SELECT m.product_id, strftime(m.month_start, '%Y%m') AS order_month,
       m.units, m.min_price, m.max_price, m.avg_price, b.avg_price AS prev_avg_price
FROM months m
LEFT JOIN months b
       ON b.product_id = m.product_id AND b.month_start = m.month_start - INTERVAL 1 MONTH
