WITH before AS (
    SELECT product_id, category_id AS old_category_id
    FROM products JOIN product_categories USING (category_id)
),
after AS (
    SELECT product_id, category_id AS new_category_id
    FROM products_next JOIN product_categories_next USING (category_id)
)
SELECT year(order_date)::INT AS order_year, old_category_id, new_category_id,
       CASE WHEN old_category_id IS NULL THEN 'enters'
            WHEN new_category_id IS NULL THEN 'leaves' ELSE 'moves' END AS movement,
       count(DISTINCT product_id) AS product_count, count(*) AS line_count,
       coalesce(sum(quantity * unit_price::DECIMAL(20, 2)), 0) AS amount
FROM order_items
LEFT JOIN before USING (product_id)
LEFT JOIN after USING (product_id)
LEFT JOIN order_headers USING (order_id)
WHERE old_category_id IS DISTINCT FROM new_category_id
GROUP BY ALL
