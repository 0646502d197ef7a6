WITH lines AS (
    SELECT *, coalesce(quantity * unit_price::DECIMAL(20, 2), 0)::DECIMAL(38, 4) AS amount
    FROM order_items
    JOIN products USING (product_id)
    JOIN product_categories USING (category_id)
    LEFT JOIN order_headers USING (order_id)
    WHERE order_date IS NOT NULL
),
years AS (
    SELECT category_id, year(order_date)::INT AS order_year, product_id, product_name,
           sum(amount) AS amount
    FROM lines
    GROUP BY ALL
)
SELECT category_id, order_year,
       (row_number() OVER (PARTITION BY category_id, order_year
                           ORDER BY amount DESC, product_id))::INT AS sales_rank,
       product_id, product_name, amount,
       sum(amount) OVER (PARTITION BY category_id, order_year) AS category_amount
FROM years
QUALIFY sales_rank <= 10
