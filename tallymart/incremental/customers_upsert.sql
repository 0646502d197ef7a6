SELECT n.*,
       CASE WHEN o.customer_id IS NULL THEN 'inserted'
            WHEN o.name IS DISTINCT FROM n.name THEN 'updated'
            WHEN o.credit_limit IS DISTINCT FROM n.credit_limit THEN 'updated'
            ELSE 'unchanged' END AS last_action
FROM customers_next n
LEFT JOIN customers o ON o.customer_id = n.customer_id
UNION ALL
SELECT *, 'deleted' FROM customers ANTI JOIN customers_next USING (customer_id)
