WITH lines AS (
    SELECT *, coalesce(quantity * unit_price::DECIMAL(20, 2), 0)::DECIMAL(38, 4) AS amount
    FROM order_items
    JOIN products USING (product_id)
    JOIN product_categories USING (category_id)
    LEFT JOIN order_headers USING (order_id)
    WHERE order_date IS NOT NULL
),
placed AS (
    SELECT *, row_number() OVER (ORDER BY order_date, order_id, item_id, amount) AS place
    FROM lines
)
SELECT product_id, order_date, order_id, item_id, amount,
       coalesce(lag(amount) OVER ledger, 0) AS prev_amount,
       sum(amount) OVER ledger AS running_amount
FROM placed
WINDOW ledger AS (PARTITION BY product_id, year(order_date) ORDER BY place)
