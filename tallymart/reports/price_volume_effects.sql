WITH yearly AS (
    SELECT category_id, product_id, year(order_date)::INT AS order_year, sum(quantity) AS units,
           sum(quantity * unit_price::DECIMAL(20, 2)) AS revenue, revenue / units AS price
    FROM order_items
    JOIN products USING (product_id)
    JOIN product_categories USING (category_id)
    JOIN order_headers USING (order_id)
    WHERE order_date IS NOT NULL AND quantity > 0 AND unit_price IS NOT NULL
    GROUP BY category_id, product_id, order_year
),
earlier AS (SELECT * REPLACE (order_year + 1 AS order_year) FROM yearly)
SELECT category_id, order_year, sum(y.revenue) AS amount,
       coalesce(sum(e.revenue), 0) AS last_year_amount,
       coalesce(sum((y.price - e.price) * y.units), 0) AS price_effect,
       coalesce(sum((y.units - e.units) * e.price), 0) AS volume_effect,
       coalesce(sum(y.revenue) FILTER (e.revenue IS NULL), 0)
           - coalesce(sum(e.revenue) FILTER (y.revenue IS NULL), 0) AS assortment_effect
FROM yearly y FULL JOIN earlier e USING (category_id, product_id, order_year)
GROUP BY category_id, order_year
HAVING amount IS NOT NULL
