WITH lines AS (
    SELECT *, coalesce(quantity * unit_price::DECIMAL(20, 2), 0)::DECIMAL(38, 4) AS amount
    FROM order_items
    JOIN products USING (product_id)
    JOIN product_categories USING (category_id)
    LEFT JOIN order_headers USING (order_id)
    WHERE year(order_date) BETWEEN 2022 AND 2025
),
months AS (
    SELECT product_id, (year(order_date) - 2022) * 12 + month(order_date) AS month_no,
           sum(amount)::DOUBLE AS amount
    FROM lines
    GROUP BY ALL
),
calendar AS (
    SELECT product_id, unnest(range(1, 49)) AS month_no
    FROM (SELECT DISTINCT product_id FROM months)
)
SELECT product_id, count(amount)::INT AS active_months,
       regr_slope(coalesce(amount, 0), month_no) AS slope,
       regr_intercept(coalesce(amount, 0), month_no) AS intercept,
       intercept + 49 * slope AS forecast_amount
FROM calendar
LEFT JOIN months USING (product_id, month_no)
GROUP BY product_id
