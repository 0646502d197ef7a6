WITH usual AS (
    SELECT product_id,
           quantile_disc(quantity, 0.5) FILTER (quantity > 0) AS usual_quantity,
           quantile_disc(unit_price, 0.5) FILTER (unit_price > 0) AS usual_price
    FROM order_items
    GROUP BY product_id
)
SELECT *,
       CASE WHEN abs(quantity) > usual_quantity * 200 THEN 'huge_quantity'
            WHEN unit_price > usual_price * 2 THEN 'high_price'
            WHEN unit_price * 2 < usual_price THEN 'low_price' END AS reason
FROM order_items
JOIN usual USING (product_id)
WHERE reason IS NOT NULL
