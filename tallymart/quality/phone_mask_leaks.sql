WITH sales AS (
    SELECT coalesce(salesman_id, 0) AS employee_id, count(*) AS line_count
    FROM order_items
    JOIN products USING (product_id)
    JOIN product_categories USING (category_id)
    LEFT JOIN order_headers USING (order_id)
    GROUP BY ALL
)
SELECT employee_id,
       (len(regexp_extract_all(phone, '\p{Nd}'))
        - len(regexp_extract_all(phone, '[0-9]')))::INT AS leaked_digits,
       replace(regexp_replace(phone, '\p{Nd}', '*', 'g'), '.', '_') AS safe_phone,
       coalesce(line_count, 0) AS mart_rows
FROM employees
LEFT JOIN sales USING (employee_id)
WHERE leaked_digits > 0
