WITH contents AS (
    SELECT DISTINCT order_id, product_id
    FROM order_items
    JOIN products USING (product_id)
    JOIN product_categories USING (category_id)
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS order_count FROM contents)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
       a.order_count AS orders_a, b.order_count AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM contents)
           / (a.order_count * b.order_count) AS lift
FROM counted a
JOIN counted b ON b.order_id = a.order_id AND b.product_id > a.product_id
GROUP BY a.product_id, b.product_id, a.order_count, b.order_count
HAVING count(*) >= 3
