WITH lines AS (
    SELECT order_id, item_id, customer_id, coalesce(salesman_id, 0) AS salesman_id,
           strftime(order_date, '%Y%m') AS order_month, product_id, product_name, description,
           category_id, category_name, quantity, unit_price,
           (quantity * unit_price::DECIMAL(20, 2))::DECIMAL(38, 4) AS amount
    FROM order_items
    JOIN products_next USING (product_id)
    JOIN product_categories_next USING (category_id)
    LEFT JOIN order_headers USING (order_id)
),
placed AS (
    SELECT *, row_number() OVER (
        ORDER BY order_id, item_id, quantity NULLS FIRST, unit_price NULLS FIRST) AS place
    FROM lines
)
SELECT l.customer_id, c.name AS customer_name, l.salesman_id,
       CASE WHEN e.employee_id IS NOT NULL
            THEN concat_ws(' ', e.first_name, e.last_name) END AS salesman_name,
       replace(regexp_replace(e.phone, '[0-9]', '*', 'g'), '.', '_') AS phone,
       e.job_title, order_month AS order_date, product_id, product_name, description,
       category_id, category_name, quantity, unit_price,
       amount AS curr_mm_amount,
       coalesce(lag(amount) OVER in_group, 0) AS prev_mm_amount,
       sum(amount) OVER in_group AS curr_mm_accm_amount,
       sum(amount) OVER in_group - amount AS prev_mm_accm_amount
FROM placed l
LEFT JOIN customers c ON c.customer_id = l.customer_id
LEFT JOIN employees_next e ON e.employee_id = l.salesman_id
WINDOW in_group AS (PARTITION BY l.customer_id, l.salesman_id, product_id, order_month
                    ORDER BY place)
