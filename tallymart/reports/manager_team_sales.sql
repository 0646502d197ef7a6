WITH RECURSIVE lines AS (
    SELECT *, coalesce(quantity * unit_price::DECIMAL(20, 2), 0)::DECIMAL(38, 4) AS amount
    FROM order_items
    JOIN products USING (product_id)
    JOIN product_categories USING (category_id)
    LEFT JOIN order_headers USING (order_id)
),
own AS (
    SELECT employee_id, coalesce(sum(amount), 0) AS amount
    FROM employees
    LEFT JOIN lines ON coalesce(salesman_id, 0) = employee_id
    GROUP BY ALL
),
teams (leader_id, member_id) AS (
    SELECT employee_id, employee_id FROM employees
    UNION
    SELECT leader_id, employee_id FROM teams JOIN employees ON manager_id = member_id
)
SELECT l.employee_id, l.amount AS own_amount, count(*) AS team_size, sum(m.amount) AS team_amount
FROM teams
JOIN own l ON l.employee_id = leader_id
JOIN own m ON m.employee_id = member_id
GROUP BY ALL
