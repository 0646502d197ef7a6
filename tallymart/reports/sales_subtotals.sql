WITH lines AS (
    SELECT *, coalesce(quantity * unit_price::DECIMAL(20, 2), 0)::DECIMAL(38, 4) AS amount
    FROM order_items
    JOIN products USING (product_id)
    JOIN product_categories USING (category_id)
    LEFT JOIN order_headers USING (order_id)
),
dated AS (
    SELECT *, year(order_date)::INT AS order_year, strftime(order_date, '%Y%m') AS order_month
    FROM lines
)
SELECT CASE grouping(category_id, order_year, order_month)
           WHEN 0 THEN 'category_month' WHEN 1 THEN 'category_year' WHEN 3 THEN 'category'
           WHEN 4 THEN 'month' WHEN 5 THEN 'year' ELSE 'all'
       END AS grain,
       category_id, order_year, order_month, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
       sum(amount) AS amount
FROM dated
GROUP BY ROLLUP (category_id), ROLLUP (order_year, order_month)
HAVING count(*) > 0
