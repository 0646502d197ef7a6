WITH lines AS (
    SELECT *, coalesce(quantity * unit_price::DECIMAL(20, 2), 0)::DECIMAL(38, 4) AS amount
    FROM order_items
    JOIN products USING (product_id)
    JOIN product_categories USING (category_id)
    LEFT JOIN order_headers USING (order_id)
    WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
),
members AS (
    SELECT customer_id, date_trunc('month', min(order_date)) AS cohort FROM lines GROUP BY ALL
),
cohorts AS (SELECT cohort, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT strftime(cohort, '%Y%m') AS cohort_month,
       date_diff('month', cohort, order_date)::INT AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers, sum(amount) AS amount
FROM lines
JOIN members USING (customer_id)
JOIN cohorts USING (cohort)
GROUP BY ALL
