WITH lines AS (
    SELECT *, coalesce(quantity * unit_price::DECIMAL(20, 2), 0)::DECIMAL(38, 4) AS amount
    FROM order_items
    JOIN products USING (product_id)
    JOIN product_categories USING (category_id)
    LEFT JOIN order_headers USING (order_id)
    WHERE order_date IS NOT NULL
),
months AS (
    SELECT product_id, strftime(order_date, '%Y%m') AS order_month,
           year(order_date) AS y, month(order_date) AS m, sum(amount) AS amount
    FROM lines
    GROUP BY ALL
)
SELECT a.product_id, a.order_month, a.amount,
       sum(b.amount) FILTER (b.y = a.y) AS ytd_amount,
       coalesce(sum(b.amount) FILTER (b.y = a.y - 1 AND b.m = a.m), 0) AS last_year_amount,
       coalesce(sum(b.amount) FILTER (b.y = a.y - 1), 0) AS last_year_ytd_amount
FROM months a
JOIN months b ON b.product_id = a.product_id AND b.m <= a.m
GROUP BY a.product_id, a.order_month, a.amount
