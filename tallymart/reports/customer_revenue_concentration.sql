WITH lines AS (
    SELECT *, coalesce(quantity * unit_price::DECIMAL(20, 2), 0)::DECIMAL(38, 4) AS amount
    FROM order_items
    JOIN products USING (product_id)
    JOIN product_categories USING (category_id)
    LEFT JOIN order_headers USING (order_id)
    WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
),
years AS (
    SELECT year(order_date)::INT AS order_year, customer_id, sum(amount) AS amount
    FROM lines
    GROUP BY ALL
)
SELECT order_year, customer_id, amount,
       row_number() OVER ranking AS sales_rank,
       sum(amount) OVER ranking AS cumulative_amount,
       (sum(amount) OVER ranking)::DOUBLE
           / nullif(sum(amount) OVER (PARTITION BY order_year), 0)::DOUBLE AS cumulative_share
FROM years
WINDOW ranking AS (PARTITION BY order_year ORDER BY amount DESC, customer_id)
